-- Distinct labelled claims and all new claims with gaps filled and value and age clipped.
WITH fills AS (
    SELECT map(list(column_name), list(fill_text)) AS word, map(list(column_name), list(fill_number)) AS number
    FROM ${fit_fill_values}
), filled AS (
    SELECT row_id, intake_id,
           coalesce(region, word['region']) AS region,
           coalesce(state, word['state']) AS state,
           coalesce(area, word['area']) AS area,
           coalesce(city, word['city']) AS city,
           coalesce(consumer_profile, word['consumer_profile']) AS consumer_profile,
           coalesce(product_category, word['product_category']) AS product_category,
           coalesce(product_type, word['product_type']) AS product_type,
           coalesce(ac_1001_issue, word['ac_1001_issue']) AS ac_1001_issue,
           coalesce(ac_1002_issue, word['ac_1002_issue']) AS ac_1002_issue,
           coalesce(ac_1003_issue, word['ac_1003_issue']) AS ac_1003_issue,
           coalesce(tv_2001_issue, word['tv_2001_issue']) AS tv_2001_issue,
           coalesce(tv_2002_issue, word['tv_2002_issue']) AS tv_2002_issue,
           coalesce(tv_2003_issue, word['tv_2003_issue']) AS tv_2003_issue,
           coalesce(claim_value, number['claim_value']) AS claim_value,
           coalesce(service_centre, number['service_centre']) AS service_centre,
           coalesce(product_age, number['product_age']) AS product_age,
           coalesce(purchased_from, word['purchased_from']) AS purchased_from,
           coalesce(call_details, number['call_details']) AS call_details,
           coalesce(purpose, word['purpose']) AS purpose,
           fraud
    FROM (SELECT *, (SELECT word FROM fills) AS word, (SELECT number FROM fills) AS number FROM ${named_issues})
    WHERE row_id IS NULL OR row_id IN (SELECT row_id FROM ${drop_duplicate_claims})
)
SELECT * REPLACE (
    if(claim_value IS NULL, NULL, least(greatest(claim_value, 0), 100000)) AS claim_value,
    if(product_age IS NULL, NULL, least(greatest(product_age, 0), 3650)) AS product_age
)
FROM filled
