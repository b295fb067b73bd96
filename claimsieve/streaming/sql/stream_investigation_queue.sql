-- The 500 most suspect claims once all updates have arrived.
SELECT claim_id, claim_amount, score AS fraud_score,
       if(score >= 0.7, 'High Risk', if(score >= 0.5, 'Medium Risk', 'Low Risk')) AS risk_category,
       (row_number() OVER (ORDER BY score DESC, claim_amount DESC, claim_id))::INT AS investigation_rank
FROM ${dated_claims} JOIN ${upsert_claim_scores} USING (claim_id)
WHERE claim_amount > 0 AND score > 0
QUALIFY investigation_rank <= 500
