-- Requests without claims or with invalid ones, once all have arrived.
SELECT request_id, endpoint, received_at,
       if(count(claim_index) = 0, 'no_data', 'invalid_claims') AS reason,
       (count(*) FILTER (NOT is_valid))::INT AS invalid_count
FROM (SELECT DISTINCT * FROM claim_requests) LEFT JOIN ${validate_request_claims} USING (request_id)
WHERE endpoint IN ('predict', 'predict_batch')
GROUP BY request_id, endpoint, received_at
HAVING NOT coalesce(bool_and(is_valid), false)
