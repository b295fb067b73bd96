-- Quartiles, whiskers and the number of outliers of claim value in each class.
WITH marked AS (
    SELECT fraud, claim_value,
           quantile_cont(claim_value, 0.25) OVER (PARTITION BY fraud) AS q1,
           quantile_cont(claim_value, 0.75) OVER (PARTITION BY fraud) AS q3,
           claim_value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM warranty
    WHERE fraud IN (0, 1) AND claim_value IS NOT NULL
)
SELECT fraud, count(*) AS value_count, q1, median(claim_value) AS median_value, q3,
       min(claim_value) FILTER (inside) AS lower_whisker, max(claim_value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM marked
GROUP BY ALL
