-- The decision on each batch request.
SELECT request_id,
       CASE WHEN any_value(json_type(document, '/claims')) IS NULL THEN 'no_claims_data'
            WHEN count(claim_index) = 0 THEN 'not_a_list'
            WHEN bool_and(is_valid) THEN 'accepted' ELSE 'invalid_claims' END AS status,
       count(claim_index)::INT AS claim_count,
       coalesce(list(claim_index ORDER BY claim_index) FILTER (NOT is_valid), []) AS invalid_indexes
FROM ${request_documents} LEFT JOIN ${validate_request_claims} USING (request_id)
WHERE endpoint = 'predict_batch'
GROUP BY request_id
