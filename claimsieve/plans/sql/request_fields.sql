-- One row per requested claim and required key, with the text or number that the key holds.
WITH lists AS (
    SELECT *, CASE endpoint WHEN 'predict' THEN [document]
                            WHEN 'predict_batch' THEN json_extract(document, '$$.claims[*]') END AS items
    FROM ${request_documents}
    WHERE document IS NOT NULL
), sent AS (
    SELECT request_id, received_at, endpoint,
           generate_subscripts(items, 1)::INT AS claim_index, unnest(items) AS claim
    FROM lists
), keyed AS (
    SELECT *, unnest([
        'Region', 'State', 'Area', 'City', 'Consumer_profile', 'Product_category', 'Product_type',
        'Claim_Value', 'Service_Centre', 'Product_Age', 'Purchased_from', 'Call_details', 'Purpose'
    ]) AS request_key
    FROM sent
)
SELECT * EXCLUDE (claim),
       json_type(claim, '/' || request_key) AS kind,
       json_extract_string(claim, '/' || request_key) AS raw,
       request_key IN ('Service_Centre', 'Product_Age') AS whole,
       if(kind = 'VARCHAR', raw, NULL) AS word,
       regexp_extract(word, '^[\t-\r\x85\pZ]*(.*?)[\t-\r\x85\pZ]*$$', 1) AS trimmed,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN if(whole, trunc(raw::DOUBLE), raw::DOUBLE)
            WHEN regexp_full_match(trimmed, if(whole, '[+-]?\d+', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN trimmed::DOUBLE END AS number
FROM keyed
