-- Claims per month from 24 months before 2026-12-15 on.
SELECT year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month,
       count(*) AS total_claims,
       sum(claim_amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (score >= 0.7) AS high_risk_claims,
       round((coalesce(sum(score), 0) / count(*))::DECIMAL(28, 12), 3)::DECIMAL(4, 3) AS avg_fraud_score
FROM claims LEFT JOIN claim_scores USING (claim_id)
WHERE claim_date >= DATE '2024-12-15'
GROUP BY ALL
ORDER BY ALL DESC
