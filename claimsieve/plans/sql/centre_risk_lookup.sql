-- New claims with their centre's fraud rate, or the overall one.
WITH labelled AS (FROM warranty WHERE fraud IN (0, 1))
SELECT intake_id, service_centre, rate IS NOT NULL AS known_centre,
       coalesce(rate, (SELECT avg(fraud) FROM labelled)) AS service_centre_risk
FROM new_claims
LEFT JOIN (SELECT service_centre, avg(fraud) AS rate FROM labelled GROUP BY ALL) USING (service_centre)
