-- Size, share and balancing weight of each class.
WITH labelled AS (FROM warranty WHERE fraud IN (0, 1))
SELECT fraud, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM labelled) AS class_share,
       (SELECT count(*) / count(DISTINCT fraud) FROM labelled) / count(*) AS class_weight
FROM labelled
GROUP BY fraud
