-- The population stability index of each attribute between the training claims and the new ones.
WITH attributes AS (
    SELECT column_name, column_name IN ('claim_value', 'product_age', 'call_details') AS is_cut
    FROM (DESCRIBE SELECT * EXCLUDE (intake_id) FROM new_claims)
), cells AS (
    FROM (
        SELECT false AS is_new, COLUMNS(* EXCLUDE (row_id, fraud))::VARCHAR FROM warranty
        UNION ALL BY NAME
        SELECT true AS is_new, COLUMNS(* EXCLUDE (intake_id))::VARCHAR FROM new_claims
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
), training_values AS (
    SELECT column_name, value, if(is_cut, try_cast(value AS DOUBLE), NULL) AS number, count(*) AS frequency
    FROM cells JOIN attributes USING (column_name)
    WHERE NOT is_new AND value IS NOT NULL
    GROUP BY ALL
), deciles AS (
    SELECT column_name, list(edge) AS edges
    FROM (
        SELECT column_name, min(number) AS edge
        FROM (
            SELECT *, sum(frequency) OVER (PARTITION BY column_name ORDER BY number) AS at_or_below,
                   sum(frequency) OVER (PARTITION BY column_name) AS total
            FROM training_values WHERE number IS NOT NULL
        ) JOIN range(1, 10) AS steps(tenths) ON 10 * at_or_below >= tenths * total
        GROUP BY column_name, tenths
    )
    GROUP BY column_name
), bins AS (
    SELECT column_name,
           CASE WHEN value IS NULL THEN 'null'
                WHEN is_cut THEN 'cut ' || len([edge FOR edge IN coalesce(edges, []) IF edge < try_cast(value AS DOUBLE)])
                WHEN frequency IS NULL THEN 'unseen'
                ELSE 'value ' || value END AS bin,
           count_if(NOT is_new) AS before, count_if(is_new) AS after
    FROM cells JOIN attributes USING (column_name)
    LEFT JOIN deciles USING (column_name) LEFT JOIN training_values USING (column_name, value)
    GROUP BY 1, 2
), shares AS (
    SELECT *, greatest(before / (SELECT count(*) FROM warranty), 0.0001) AS p,
           greatest(after / (SELECT count(*) FROM new_claims), 0.0001) AS q
    FROM bins
)
SELECT column_name,
       coalesce(sum(before) FILTER (bin = 'null'), 0)::BIGINT AS training_missing,
       coalesce(sum(after) FILTER (bin = 'null'), 0)::BIGINT AS new_missing,
       coalesce(sum(after) FILTER (bin = 'unseen'), 0)::BIGINT AS unseen_claims,
       if(sum(before) > 0 AND sum(after) > 0, sum((q - p) * ln(q / p)), NULL) AS psi,
       psi >= 0.1 AS drifted
FROM attributes LEFT JOIN shares USING (column_name)
GROUP BY column_name
