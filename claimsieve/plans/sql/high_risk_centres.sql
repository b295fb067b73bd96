-- Centres whose fraud rate exceeds the share of fraud among all rows.
SELECT service_centre, count(*) AS total_claims, sum(fraud)::BIGINT AS fraud_count,
       avg(fraud) AS fraud_rate, overall_rate
FROM (SELECT *, avg((fraud = 1 IS TRUE)::INT) OVER () AS overall_rate FROM warranty)
WHERE fraud IN (0, 1) AND service_centre IS NOT NULL
GROUP BY service_centre, overall_rate
HAVING fraud_rate > overall_rate
ORDER BY fraud_rate DESC
