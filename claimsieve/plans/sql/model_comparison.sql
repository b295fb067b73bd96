-- Five scores of each model, and which has the best weighted F1.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM ${decided_predictions}
    WHERE probability IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name ORDER BY probability)
), areas AS (
    SELECT model_name,
           (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS area
    FROM ranked
    GROUP BY model_name
)
SELECT model_name, accuracy, precision_score AS weighted_precision, recall_score AS weighted_recall,
       f1_score AS weighted_f1, coalesce(area, 0) AS roc_auc,
       row_number() OVER (ORDER BY f1_score DESC, model_name) = 1 AS is_best
FROM ${class_report} LEFT JOIN areas USING (model_name)
WHERE class_name = 'weighted avg'
