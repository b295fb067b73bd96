-- The number of ledger claims with each defect. (2a + b) // 2b rounds a / b half up.
SELECT *,
       (((20000 * invalid_date_claims + total_claims) // nullif(2 * total_claims, 0)) * 0.01)
           ::DECIMAL(5, 2) AS invalid_date_pct
FROM (
    SELECT count(*) AS total_claims,
           count(*) FILTER (claim_date < purchase_date) AS invalid_date_claims,
           count(*) FILTER (claim_date IS NULL OR purchase_date IS NULL) AS missing_dates,
           count(*) FILTER (coalesce(claim_amount, 0) <= 0) AS invalid_amounts,
           count(*) FILTER (replace(coalesce(service_center, ''), ' ', '') = '')
               AS missing_service_centers
    FROM claims
)
