-- Valid claims with a positive score, numbered from the most suspect one.
SELECT *, row_number() OVER (ORDER BY fraud_score DESC, claim_amount DESC, claim_id) AS place
FROM ${scored_valid_claims}
WHERE fraud_score > 0
