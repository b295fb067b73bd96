-- Precision and recall of the checklist at each score.
WITH labelled AS (FROM ${checklist_points} WHERE fraud IN (0, 1))
SELECT *,
       (SELECT avg(fraud) FROM labelled WHERE points >= rule_score) AS precision_score,
       (SELECT avg((points >= rule_score)::INT) FROM labelled WHERE fraud = 1) AS recall_score
FROM (
    SELECT points AS rule_score, count(*) AS claim_count, sum(fraud)::BIGINT AS fraud_count
    FROM labelled
    GROUP BY points
)
