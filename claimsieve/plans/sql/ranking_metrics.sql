-- ROC area by the rank-sum formula, and the mean precision at each positive case.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
           avg(label) OVER (PARTITION BY model_name ORDER BY probability DESC) AS precision_here
    FROM model_predictions
    WHERE label IN (0, 1) AND probability IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY model_name
