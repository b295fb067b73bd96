-- Counts and unweighted means over the repeat customers.
SELECT count(*) AS customers_with_multiple_claims,
       count(*) FILTER (total_claims >= 5) AS customers_with_5plus_claims,
       count(*) FILTER (service_centers_used > 1) AS customers_using_multiple_centers,
       round(avg(total_claim_amount)::DECIMAL(28, 8), 2)::DECIMAL(22, 2) AS avg_total_claimed_per_customer,
       round(favg(avg_days_to_claim)::DECIMAL(28, 10), 1)::DECIMAL(9, 1) AS avg_days_to_claim_overall
FROM ${repeat_customer_profiles}
