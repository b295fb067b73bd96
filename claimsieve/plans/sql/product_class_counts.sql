-- Both classes side by side for each product type.
SELECT product_type, sum(1 - fraud)::BIGINT AS legitimate_claims, sum(fraud)::BIGINT AS fraud_claims
FROM warranty
WHERE fraud IN (0, 1) AND product_type IS NOT NULL
GROUP BY product_type
