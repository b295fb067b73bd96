-- Pearson's coefficient for each ordered pair of numeric columns, over the rows that have both.
WITH cells AS ${numeric_cells}, names AS (
    SELECT ['ac_1001_issue', 'ac_1002_issue', 'ac_1003_issue', 'tv_2001_issue', 'tv_2002_issue',
            'tv_2003_issue', 'claim_value', 'service_centre', 'product_age', 'call_details', 'fraud'] AS every
), measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT column_a, unnest(every) AS column_b FROM (SELECT every, unnest(every) AS column_a FROM names))
LEFT JOIN measured USING (column_a, column_b)
