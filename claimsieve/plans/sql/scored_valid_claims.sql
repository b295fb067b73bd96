-- Every valid claim with its score and risk category.
SELECT claim_id, customer_id, service_center, product_type, claim_amount, days_to_claim,
       coalesce(score, 0)::DECIMAL(4, 3) AS fraud_score,
       if(score >= 0.7, 'High Risk', if(score >= 0.5, 'Medium Risk', 'Low Risk')) AS risk_category
FROM ${dated_claims} LEFT JOIN claim_scores USING (claim_id)
WHERE claim_amount > 0
