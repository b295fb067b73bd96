-- Money and high-risk claims covered down to each rank.
SELECT claim_id, fraud_score, claim_amount, place AS investigation_rank,
       (sum(claim_amount) OVER (ORDER BY place))::DECIMAL(22, 2) AS cumulative_savings,
       count(*) FILTER (fraud_score >= 0.7) OVER (ORDER BY place) AS cumulative_high_risk
FROM ${ranked_flagged_claims}
