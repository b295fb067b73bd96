-- The features of the new claims.
SELECT * EXCLUDE (row_id, fraud) FROM ${model_features} WHERE intake_id IS NOT NULL
