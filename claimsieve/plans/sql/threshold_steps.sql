-- Each model's cases at, and at or above, each of its probabilities.
SELECT model_name, probability AS threshold, sum(label) AS positives, sum(1 - label) AS negatives,
       sum(positives) OVER falling AS hits, sum(negatives) OVER falling AS alarms,
       hits / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
       alarms / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM model_predictions
WHERE label IN (0, 1) AND probability IS NOT NULL
GROUP BY model_name, probability
WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC)
