-- Accuracy, mean squared error and R squared of each model's classes.
SELECT model_name, count(*) AS case_count, avg((label = prediction)::INT) AS accuracy,
       avg((label - prediction) ** 2) AS mse, 1 - mse / nullif(var_pop(label), 0) AS r2
FROM ${decided_predictions}
GROUP BY model_name
