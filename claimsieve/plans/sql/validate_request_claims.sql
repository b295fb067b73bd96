-- The missing and the invalid keys of each requested claim.
SELECT request_id, claim_index, count(problem) = 0 AS is_valid,
       coalesce(list(request_key ORDER BY request_key) FILTER (problem = 'missing'), []) AS missing_keys,
       coalesce(list(request_key ORDER BY request_key) FILTER (problem <> 'missing'), []) AS invalid_keys
FROM ${request_problems}
GROUP BY request_id, claim_index
