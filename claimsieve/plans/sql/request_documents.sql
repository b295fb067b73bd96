-- Each request once, with its body as JSON if that is an object with at least one key.
SELECT request_id, received_at, endpoint,
       CASE WHEN json_valid(body) THEN if(len(json_keys(body)) > 0, body::JSON, NULL) END AS document
FROM (SELECT DISTINCT * FROM claim_requests)
