-- Customers with more than one validly dated claim.
SELECT customer_id, count(*) AS total_claims,
       list_unique(list(service_center))::BIGINT AS service_centers_used,
       list_unique(list(product_type))::BIGINT AS product_types_claimed,
       sum(claim_amount)::DECIMAL(22, 2) AS total_claim_amount,
       min(purchase_date) AS first_purchase, max(claim_date) AS last_claim,
       avg(days_to_claim) AS avg_days_to_claim
FROM ${dated_claims}
GROUP BY ALL
HAVING count(*) > 1
