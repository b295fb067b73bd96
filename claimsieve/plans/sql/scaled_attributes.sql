-- The numeric attributes of each claim, each as a struct of its three scalings.
SELECT row_id, scaled.* EXCLUDE (row_id)
FROM warranty LEFT JOIN (
    PIVOT (
        SELECT row_id, column_name, {
            standard: if(min_value = max_value, 0, (x - mean_value) / deviation),
            minmax: if(min_value = max_value, 0, (x - min_value) / (max_value - min_value)),
            robust: (x - median_value) / if(q1 = q3, 1, q3 - q1)
        } AS scalings
        FROM ${numeric_cells} JOIN ${numeric_statistics} USING (column_name)
    ) ON column_name IN (claim_value, service_centre, product_age, call_details) USING first(scalings)
) AS scaled USING (row_id)
