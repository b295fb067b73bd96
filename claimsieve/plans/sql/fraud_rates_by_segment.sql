-- Fraud rates by region, area and centre; halves go to the even digit.
SELECT dimension, segment, count(*) FILTER (fraud IN (0, 1)) AS total_claims,
       count(*) FILTER (fraud = 1) AS fraud_count,
       if(dimension = 'area', round_even(100 * fraud_count / nullif(total_claims, 0), 0) / 100,
                              round_even(1000 * fraud_count / nullif(total_claims, 0), 0) / 1000
       )::DECIMAL(4, 3) AS fraud_rate,
       round(avg(claim_value) FILTER (dimension = 'area')::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_claim_value
FROM (
    UNPIVOT (SELECT fraud, claim_value, region, area, service_centre::VARCHAR AS service_centre FROM warranty)
    ON region, area, service_centre INTO NAME dimension VALUE segment
)
GROUP BY dimension, segment
