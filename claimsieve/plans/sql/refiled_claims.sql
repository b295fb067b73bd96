-- Every filing of a claim but the first.
SELECT claim_id, first(claim_id) OVER filings_of_claim AS original_claim_id,
       row_number() OVER filings_of_claim AS filing_no, count(*) OVER filings_of_claim AS filings,
       customer_id, service_center, product_type, purchase_date, claim_date, claim_amount
FROM claims
WINDOW filings_of_claim AS (
    PARTITION BY customer_id, service_center, product_type, purchase_date, claim_date, claim_amount
    ORDER BY claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY filing_no > 1
