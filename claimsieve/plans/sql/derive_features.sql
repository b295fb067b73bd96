-- The five derived features of each raw claim.
SELECT row_id,
       CASE WHEN claim_value > 30000 THEN 'Very_High' WHEN claim_value > 15000 THEN 'High'
            WHEN claim_value > 5000 THEN 'Medium' WHEN claim_value > 0 THEN 'Low' END AS claim_value_category,
       CASE WHEN product_age > 1095 THEN 'Very_Old' WHEN product_age > 365 THEN 'Old'
            WHEN product_age > 30 THEN 'Recent' WHEN product_age > 0 THEN 'New' END AS product_age_category,
       avg(fraud) FILTER (fraud IN (0, 1) AND service_centre IS NOT NULL) OVER (PARTITION BY service_centre)
           AS service_centre_risk,
       region || '_' || product_type AS region_product,
       claim_value / nullif(product_age::DOUBLE + 1, 0) AS claim_product_ratio
FROM warranty
