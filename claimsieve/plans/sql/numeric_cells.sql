-- One row per claim and non-null value of a numeric column.
UNPIVOT (
    SELECT row_id, fraud AS class,
           COLUMNS('_issue|claim_value|service_centre|product_age|call_details|fraud')::DOUBLE
    FROM warranty
) ON COLUMNS(* EXCLUDE (row_id, class)) INTO NAME column_name VALUE x
