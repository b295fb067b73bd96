-- The request fields with what is wrong with each; values count only if no key is missing.
SELECT *,
       CASE WHEN kind IS NULL THEN 'missing'
            WHEN count(kind) OVER (PARTITION BY request_id, claim_index) < 13 THEN NULL
            WHEN allowed IS NOT NULL THEN if(list_contains(allowed, word), NULL, 'not_allowed')
            WHEN low IS NOT NULL AND number IS NULL THEN 'not_a_number'
            WHEN number NOT BETWEEN low AND high THEN 'out_of_range' END AS problem
FROM ${request_fields}
LEFT JOIN (
    VALUES ('Claim_Value', 0, 100000), ('Service_Centre', 10, 20), ('Product_Age', 0, 3650),
           ('Call_details', 0, 30)
) AS ranges(request_key, low, high) USING (request_key)
LEFT JOIN (
    VALUES ('Region', ['North', 'South', 'East', 'West', 'North East']),
           ('Area', ['Urban', 'Rural']),
           ('Consumer_profile', ['Business', 'Personal']),
           ('Product_category', ['Entertainment', 'Household']),
           ('Product_type', ['TV', 'AC']),
           ('Purchased_from', ['Manufacturer', 'Dealer', 'Online']),
           ('Purpose', ['Claim', 'Complaint', 'Inquiry'])
) AS choices(request_key, allowed) USING (request_key)
