-- Claims whose value is absent or within the fences.
SELECT warranty.*
FROM warranty LEFT JOIN ${numeric_statistics} ON column_name = 'claim_value'
WHERE claim_value IS NULL OR claim_value BETWEEN lower_fence AND upper_fence
