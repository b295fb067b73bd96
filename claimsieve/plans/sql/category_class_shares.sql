-- Claims per column, category and class, and their share within the column.
SELECT column_name, category, fraud, count(*) AS claim_count,
       claim_count / sum(claim_count) OVER (PARTITION BY column_name) AS claim_share
FROM (
    UNPIVOT (
        SELECT fraud, region, state, city, area, consumer_profile, purchased_from, purpose,
               service_centre::VARCHAR AS service_centre, COLUMNS('_issue')
        FROM ${named_issues}
        WHERE fraud IN (0, 1)
    ) ON COLUMNS(* EXCLUDE (fraud)) INTO NAME column_name VALUE category
)
GROUP BY column_name, category, fraud
