-- Predictions with a known label and a predicted class.
FROM model_predictions WHERE label IN (0, 1) AND prediction IN (0, 1)
