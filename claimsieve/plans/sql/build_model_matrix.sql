-- The features of the distinct labelled claims.
SELECT * EXCLUDE (intake_id, fraud), fraud FROM ${model_features} WHERE row_id IS NOT NULL
