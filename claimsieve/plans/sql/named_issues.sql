-- Labelled claims (with a row_id) and new claims (with an intake_id), issue codes replaced by names.
SELECT COLUMNS(lambda name: name NOT LIKE '%issue'),
       MAP {0: 'No Issue', 1: 'repair', 2: 'replacement'}[COLUMNS('.*_issue')] AS '\0'
FROM (FROM warranty UNION ALL BY NAME FROM new_claims)
