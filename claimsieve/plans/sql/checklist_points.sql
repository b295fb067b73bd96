-- The checklist score of every labelled and every new claim.
SELECT row_id, intake_id, fraud,
       least(0.95, 0.3 * (claim_value > 20000 IS TRUE)::INT
                 + 0.2 * (product_age < 30 IS TRUE)::INT
                 + 0.3 * (service_centre IN (10, 15, 16) IS TRUE)::INT
                 + 0.2 * ((consumer_profile = 'Business' AND product_type = 'TV') IS TRUE)::INT
       )::DECIMAL(3, 2) AS points
FROM (FROM warranty UNION ALL BY NAME FROM new_claims)
