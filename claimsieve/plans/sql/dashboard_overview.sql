-- The headline figures of the analysis page.
SELECT count(*) AS total_claims, count(*) FILTER (fraud = 1) AS fraud_claims,
       count(*) FILTER (fraud = 0) AS legitimate_claims,
       100 * fraud_claims / nullif(total_claims, 0) AS fraud_rate_pct,
       avg(claim_value) AS avg_claim_value
FROM warranty
