-- Each model's flags, risk levels and mean probability.
SELECT model_name, count(*) AS total_claims, sum(prediction)::BIGINT AS fraud_detected,
       count(*) FILTER (p < 0.5) AS low_risk_claims,
       count(*) FILTER (p >= 0.5 AND p < 0.7) AS medium_risk_claims,
       count(*) FILTER (p >= 0.7) AS high_risk_claims,
       round(avg(round(p, 4))::DECIMAL(28, 12), 4)::DOUBLE AS avg_fraud_probability
FROM (SELECT *, coalesce(probability, prediction) AS p FROM model_predictions)
WHERE prediction IN (0, 1)
GROUP BY model_name
