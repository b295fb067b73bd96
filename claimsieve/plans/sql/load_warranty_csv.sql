-- The well-formed data lines of the exports, typed.
WITH records AS (
    SELECT line_id, regexp_replace(line, '\r\z', '') || ',' AS record,
           '("(?:[^"]|"")*"|[^",][^,]*|),' AS field
    FROM warranty_csv
    WHERE line_no <> 1
), split AS (
    SELECT line_id,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN regexp_extract_all(record, field, 1)]
               AS fields
    FROM records
    WHERE regexp_full_match(record, '(?:' || field || '){20,21}')
), texts AS (
    SELECT line_id,
           [if(x IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, x) FOR x IN fields[-20:]] AS f
    FROM split
)
SELECT line_id, f[1] AS region, f[2] AS state, f[3] AS area, f[4] AS city, f[5] AS consumer_profile,
       f[6] AS product_category, f[7] AS product_type,
       f[8]::INT AS ac_1001_issue, f[9]::INT AS ac_1002_issue, f[10]::INT AS ac_1003_issue,
       f[11]::INT AS tv_2001_issue, f[12]::INT AS tv_2002_issue, f[13]::INT AS tv_2003_issue,
       f[14]::DOUBLE AS claim_value, f[15]::INT AS service_centre, f[16]::INT AS product_age,
       f[17] AS purchased_from, f[18]::DOUBLE AS call_details, f[19] AS purpose, f[20]::INT AS fraud
FROM texts
WHERE [x FOR x IN list_select(f, [14, 18]) IF NOT regexp_full_match(x, '-?\d+(\.\d+)?')] = []
  AND [x FOR x IN list_select(f, [8, 9, 10, 11, 12, 13, 15, 16, 20])
       IF NOT regexp_full_match(x, '-?\d+(\.0+)?')
          OR try_cast(x AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647] = []
