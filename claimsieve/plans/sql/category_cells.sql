-- One row per labelled or new claim and categorical attribute, with 'nan' for null.
UNPIVOT (
    SELECT row_id, intake_id,
           coalesce(COLUMNS(* EXCLUDE (
               row_id, intake_id, fraud, claim_value, service_centre, product_age, call_details
           )), 'nan')
    FROM ${named_issues}
) ON COLUMNS(* EXCLUDE (row_id, intake_id)) INTO NAME feature VALUE category
