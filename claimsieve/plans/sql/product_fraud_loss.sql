-- Confirmed fraud and its estimated cost for each product.
WITH products AS (
    SELECT product_type, count(*) AS total_claims,
           count(*) FILTER (fraud_label IN ('Yes', '1', 'TRUE', 'true')) AS confirmed_fraud,
           avg(claim_amount) AS amount,
           avg(days_to_claim) AS days,
           count(DISTINCT service_center) AS centres
    FROM ${dated_claims}
    WHERE fraud_label IS NOT NULL
    GROUP BY ALL
)
SELECT product_type, total_claims, confirmed_fraud,
       round((100 * confirmed_fraud / total_claims)::DECIMAL(28, 8), 2)::DECIMAL(5, 2) AS fraud_rate_pct,
       round(amount::DECIMAL(28, 8), 2)::DECIMAL(12, 2) AS avg_claim_amount,
       round(days::DECIMAL(28, 8), 1)::DECIMAL(9, 1) AS avg_days_to_claim,
       centres AS service_centers_involved,
       round((confirmed_fraud * amount)::DECIMAL(28, 7), 2)::DECIMAL(22, 2) AS estimated_fraud_loss
FROM products
WHERE total_claims >= 10
ORDER BY fraud_rate_pct DESC, estimated_fraud_loss DESC
