-- Descriptive statistics of the numeric attributes and the label.
SELECT column_name, coalesce(n, 0) AS value_count, mean_value, std_value, min_value,
       q1, median_value, q3, max_value
FROM unnest(['claim_value', 'service_centre', 'product_age', 'call_details', 'fraud']) AS wanted(column_name)
LEFT JOIN ${numeric_statistics} USING (column_name)
