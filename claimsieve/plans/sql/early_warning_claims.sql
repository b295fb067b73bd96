-- New claims above the mean value of fraudulent ones.
SELECT *
FROM (
    SELECT intake_id, service_centre, claim_value,
           (SELECT avg(past.claim_value) FROM warranty AS past WHERE fraud = 1) AS warning_value
    FROM new_claims
)
WHERE claim_value > warning_value
