-- One typed row per requested claim.
SELECT request_id, claim_index, received_at,
       words['Region'] AS region, words['State'] AS state, words['Area'] AS area, words['City'] AS city,
       words['Consumer_profile'] AS consumer_profile, words['Product_category'] AS product_category,
       words['Product_type'] AS product_type, numbers['Claim_Value'] AS claim_value,
       try_cast(numbers['Service_Centre'] AS INT) AS service_centre,
       try_cast(numbers['Product_Age'] AS INT) AS product_age,
       words['Purchased_from'] AS purchased_from, numbers['Call_details'] AS call_details,
       words['Purpose'] AS purpose
FROM (
    SELECT request_id, claim_index, received_at, map(list(request_key), list(word)) AS words,
           map(list(request_key), list(if(isfinite(number), number, NULL))) AS numbers
    FROM ${request_fields}
    GROUP BY ALL
)
