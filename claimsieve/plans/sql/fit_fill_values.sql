-- The gaps in each attribute of the distinct claims, and its median or most frequent value.
WITH kept AS (
    SELECT * EXCLUDE (row_id, intake_id, fraud)
    FROM ${named_issues} SEMI JOIN ${drop_duplicate_claims} USING (row_id)
), numbers AS (
    UNPIVOT (SELECT median(COLUMNS('claim_value|service_centre|product_age|call_details')::DOUBLE) FROM kept) ON *
), texts AS (
    SELECT DISTINCT ON (name) name, value
    FROM (UNPIVOT (SELECT * EXCLUDE (claim_value, service_centre, product_age, call_details) FROM kept) ON *)
    GROUP BY name, value
    ORDER BY count(*) DESC, value
)
SELECT name AS column_name, gaps.value AS missing_count,
       numbers.value AS fill_number, texts.value AS fill_text
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM kept) ON *) AS gaps
LEFT JOIN numbers USING (name)
LEFT JOIN texts USING (name)
