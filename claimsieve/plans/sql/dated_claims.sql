-- Ledger claims that were not filed before the purchase.
SELECT *, (claim_date - purchase_date)::INT AS days_to_claim
FROM claims
WHERE claim_date >= purchase_date
