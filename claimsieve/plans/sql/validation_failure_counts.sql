-- Claims and requests for each way in which a key fails.
SELECT endpoint, request_key, problem, count(*) AS claim_count, count(DISTINCT request_id) AS request_count
FROM ${request_problems}
WHERE problem IS NOT NULL
GROUP BY ALL
