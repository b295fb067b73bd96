-- The table of scores across folds without its display text.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
           if(probability IS NULL, NULL, label) AS ranked_label
    FROM ${decided_predictions}
    WHERE fold IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name, fold ORDER BY probability NULLS LAST)
), folds AS (
    SELECT model_name, fold, avg((label = prediction)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1,
           (avg(midrank) FILTER (ranked_label = 1) - (sum(ranked_label) + 1) / 2)
               / nullif(sum(1 - ranked_label), 0) AS roc_auc
    FROM ranked
    GROUP BY model_name, fold
)
SELECT model_name, name AS metric, count(*)::INT AS fold_count,
       avg(value) AS mean_score, stddev_pop(value) AS std_score
FROM (UNPIVOT folds ON COLUMNS(* EXCLUDE (model_name, fold)))
GROUP BY ALL
