-- Equal-width bins over both classes, counted for each class.
WITH ranged AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi
    FROM ${numeric_cells}
    JOIN (VALUES ('claim_value', 30), ('product_age', 20), ('call_details', 30)) AS charts(column_name, bins)
        USING (column_name)
    WHERE class IN (0, 1)
)
SELECT column_name, class AS fraud, bin_no, lo + bin_no * (hi - lo) / bins AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / bins AS bin_end, count(*) AS claim_count
FROM (
    SELECT *, CASE x WHEN lo THEN 0 WHEN hi THEN bins - 1
                     ELSE floor((x - lo) * bins / (hi - lo))::INT END AS bin_no
    FROM ranged
)
GROUP BY ALL
