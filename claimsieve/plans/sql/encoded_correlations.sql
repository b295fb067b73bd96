-- Pearson's coefficients of all attributes and the label, encoded and without value outliers.
WITH kept AS ${filter_value_outliers}, names AS (
    SELECT list(name) AS every FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_id))) FROM kept) ON *)
), cells AS (
    SELECT row_id, feature AS column_name, dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1 AS x
    FROM ${category_cells} SEMI JOIN kept USING (row_id)
    UNION ALL
    SELECT row_id, column_name, x
    FROM ${numeric_cells} SEMI JOIN kept USING (row_id)
    WHERE column_name NOT LIKE '%issue'
), measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY ALL
)
FROM (SELECT column_a, unnest(every) AS column_b FROM (SELECT every, unnest(every) AS column_a FROM names))
LEFT JOIN measured USING (column_a, column_b)
