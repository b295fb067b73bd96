-- Counts that describe the raw labelled claims.
WITH content AS (
    SELECT * EXCLUDE (row_id) FROM warranty
), per_column AS (
    SELECT 'missing' AS metric, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM content) ON *)
    UNION ALL
    SELECT 'distinct', * FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM content) ON *)
)
SELECT metric, name AS item, value AS metric_value FROM per_column
UNION ALL SELECT 'rows', 'all', count(*) FROM content
UNION ALL SELECT 'columns', 'all', count(DISTINCT name) FROM per_column
UNION ALL SELECT 'duplicates', 'all', count(*) - (SELECT count(*) FROM ${drop_duplicate_claims}) FROM content
UNION ALL SELECT 'class_count', fraud::VARCHAR, count(*) FROM content WHERE fraud IS NOT NULL GROUP BY fraud
UNION ALL
SELECT 'outliers', name, count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence)
FROM per_column
LEFT JOIN (FROM ${numeric_cells} JOIN ${numeric_statistics} USING (column_name)) ON name = column_name
WHERE metric = 'missing'
  AND regexp_matches(name, '_issue|claim_value|service_centre|product_age|call_details|fraud')
GROUP BY name
