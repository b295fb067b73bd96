-- Reviewed outcomes by risk category.
WITH reviewed AS (
    SELECT scored.*, fraud_label IN ('Yes', '1', 'TRUE', 'true') AS is_fraud
    FROM ${scored_valid_claims} AS scored JOIN claims USING (claim_id)
    WHERE fraud_label IS NOT NULL
)
SELECT risk_category, count(*) AS reviewed_claims,
       count(*) FILTER (is_fraud) AS confirmed_fraud,
       coalesce(sum(claim_amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount,
       confirmed_fraud / reviewed_claims AS fraud_rate,
       confirmed_fraud / nullif((SELECT count(*) FROM reviewed WHERE is_fraud), 0) AS share_of_fraud
FROM reviewed
GROUP BY risk_category
