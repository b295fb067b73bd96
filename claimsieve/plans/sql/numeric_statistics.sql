-- Moments, quartiles and outlier fences of each numeric column that has values.
SELECT column_name, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       stddev_pop(x) AS deviation, min(x) AS min_value, max(x) AS max_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM ${numeric_cells}
GROUP BY column_name
