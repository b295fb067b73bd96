-- What the 500 most suspect claims amount to.
SELECT (SELECT count(*) FROM ${ranked_flagged_claims}) AS total_flagged_claims,
       count(*) AS recommended_investigations,
       sum(claim_amount)::DECIMAL(22, 2) AS estimated_savings_amount,
       round(avg(fraud_score)::DECIMAL(28, 10), 3)::DECIMAL(4, 3) AS avg_risk_score_top_k,
       count(*) FILTER (fraud_score >= 0.7) AS high_risk_in_top_k
FROM ${top_investigations}
