-- The findings of the insights page.
WITH labelled AS (FROM warranty WHERE fraud IN (0, 1))
SELECT 100 * avg((fraud = 1 IS TRUE)::INT) AS fraud_rate_pct,
       avg(claim_value) FILTER (fraud = 1) AS avg_fraud_value,
       avg(claim_value) FILTER (fraud = 0) AS avg_legit_value,
       100 * (avg_fraud_value / nullif(avg_legit_value, 0) - 1) AS value_gap_pct,
       (SELECT product_type FROM labelled WHERE product_type IS NOT NULL
        GROUP BY 1 ORDER BY avg(fraud) DESC, 1 LIMIT 1) AS riskiest_product,
       (SELECT region FROM labelled WHERE region IS NOT NULL
        GROUP BY 1 ORDER BY avg(fraud) DESC, 1 LIMIT 1) AS riskiest_region,
       (SELECT count(*) FROM ${high_risk_centres}) AS high_risk_centres,
       coalesce(sum(claim_value) FILTER (fraud = 1), 0) AS total_fraud_value,
       0.8 * total_fraud_value AS potential_savings
FROM warranty
