-- The 500 most suspect claims.
SELECT claim_id, claim_amount, service_center, product_type, days_to_claim, fraud_score,
       risk_category, place::INT AS investigation_rank
FROM ${ranked_flagged_claims}
WHERE place <= 500
ORDER BY place
