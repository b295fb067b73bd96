-- Claims dated before their purchase, by centre and product.
SELECT service_center, product_type, count(*) AS invalid_claims,
       min(gap)::INT AS min_days_diff, max(gap)::INT AS max_days_diff
FROM (SELECT *, claim_date - purchase_date AS gap FROM claims)
WHERE gap < 0
GROUP BY ALL
ORDER BY invalid_claims DESC
