-- The 24 standardised features of labelled and new claims; only labelled ones are learned from.
WITH derived AS (
    SELECT *,
           CASE WHEN claim_value > 30000 THEN 'Very_High' WHEN claim_value > 15000 THEN 'High'
                WHEN claim_value > 5000 THEN 'Medium' WHEN claim_value > 0 THEN 'Low' END
               AS claim_value_category,
           CASE WHEN product_age > 1095 THEN 'Very_Old' WHEN product_age > 365 THEN 'Old'
                WHEN product_age > 30 THEN 'Recent' WHEN product_age > 0 THEN 'New' END
               AS product_age_category,
           coalesce(avg(fraud) OVER (PARTITION BY service_centre), avg(fraud) OVER ()) AS service_centre_risk,
           region || '_' || product_type AS region_product,
           claim_value / (product_age + 1) AS claim_product_ratio
    FROM ${cleaned_claims}
    WHERE fraud IN (0, 1) OR intake_id IS NOT NULL
), words AS (
    UNPIVOT (
        SELECT row_id, intake_id, fraud, coalesce(COLUMNS(* EXCLUDE (
            row_id, intake_id, fraud, claim_value, service_centre, product_age, call_details,
            service_centre_risk, claim_product_ratio
        )), 'nan')
        FROM derived
    ) ON COLUMNS(* EXCLUDE (row_id, intake_id, fraud)) INTO NAME feature VALUE category
), codes AS (
    SELECT DISTINCT feature, category, dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1 AS code
    FROM words
    WHERE row_id IS NOT NULL
), cells AS (
    SELECT row_id, intake_id, fraud, feature, coalesce(code, 0)::DOUBLE AS x
    FROM words LEFT JOIN codes USING (feature, category)
    UNION ALL
    SELECT row_id, intake_id, fraud, name, value
    FROM (UNPIVOT derived ON claim_value, service_centre, product_age, call_details,
                             service_centre_risk, claim_product_ratio)
), scales AS (
    SELECT feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM cells
    WHERE row_id IS NOT NULL
    GROUP BY feature
)
PIVOT (
    SELECT row_id, intake_id, fraud, feature, (x - centre) / spread AS z FROM cells JOIN scales USING (feature)
) ON feature IN (
    region, state, area, city, consumer_profile, product_category, product_type,
    ac_1001_issue, ac_1002_issue, ac_1003_issue, tv_2001_issue, tv_2002_issue, tv_2003_issue,
    claim_value, service_centre, product_age, purchased_from, call_details, purpose,
    claim_value_category, product_age_category, service_centre_risk, region_product, claim_product_ratio
) USING first(z)
