-- Each centre's rate, money, score and grade.
SELECT service_centre, total_claims, fraud_count, fraud_rate,
       round(avg(claim_value)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS avg_claim_value,
       round(coalesce(sum(claim_value), 0), 3) AS total_claim_value,
       (round_even((1000 * fraud_rate * total_claims)::BIGINT / 10, 0) / 100)::DECIMAL(18, 2) AS risk_score,
       CASE WHEN fraud_rate > 0.15 THEN 'High' WHEN fraud_rate > 0.05 THEN 'Medium'
            WHEN fraud_rate > 0 THEN 'Low' END AS risk_level
FROM warranty
JOIN ${fraud_rates_by_segment} ON dimension = 'service_centre' AND segment = service_centre::VARCHAR
GROUP BY service_centre, total_claims, fraud_count, fraud_rate
ORDER BY risk_score DESC
