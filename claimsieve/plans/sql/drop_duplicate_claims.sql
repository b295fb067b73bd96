-- The first of each set of equal claims.
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies
FROM warranty
GROUP BY ALL
