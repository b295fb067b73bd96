-- Each centre's risk score and its ingredients.
WITH centres AS (
    SELECT service_center, count(*) AS total_claims,
           100 * avg((days_to_claim <= 14)::INT) AS early,
           avg(claim_amount) AS amount,
           count(*) / nullif(count(DISTINCT customer_id), 0) AS repeats,
           avg(days_to_claim) AS days,
           count(DISTINCT product_type) AS product_variety
    FROM ${dated_claims}
    WHERE claim_amount > 0
    GROUP BY ALL
)
SELECT service_center, total_claims,
       round(early::DECIMAL(28, 8), 2)::DECIMAL(5, 2) AS early_failure_pct,
       round(amount::DECIMAL(28, 8), 2)::DECIMAL(12, 2) AS avg_claim_amount,
       round(repeats::DECIMAL(28, 8), 2)::DECIMAL(14, 2) AS claims_per_customer,
       round(days::DECIMAL(28, 8), 1)::DECIMAL(9, 1) AS avg_days_to_claim,
       product_variety,
       CASE WHEN repeats IS NOT NULL THEN round((
           0.4 * early + 0.3 * least(20 * (repeats - 1), 40) + 0.3 * greatest(0, (amount - 1000) / 100)
       )::DECIMAL(28, 10), 2)::DECIMAL(14, 2) END AS risk_score
FROM centres
WHERE total_claims >= 10
ORDER BY risk_score DESC, early_failure_pct DESC
