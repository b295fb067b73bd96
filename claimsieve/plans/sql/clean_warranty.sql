-- The cleaned training claims.
SELECT * EXCLUDE (intake_id) FROM ${cleaned_claims} WHERE row_id IS NOT NULL
