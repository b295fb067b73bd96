-- New claims with learned codes in place of categories.
PIVOT (
    SELECT intake_id, feature, coalesce(code, 0) AS code,
           (count(*) FILTER (codes.code IS NULL) OVER (PARTITION BY intake_id))::INT AS unseen_count
    FROM ${category_cells} LEFT JOIN ${fit_category_codes} AS codes USING (feature, category)
    WHERE intake_id IS NOT NULL
) ON feature IN (
    region, state, area, city, consumer_profile, product_category, product_type,
    ac_1001_issue, ac_1002_issue, ac_1003_issue, tv_2001_issue, tv_2002_issue, tv_2003_issue,
    purchased_from, purpose
) USING first(code)
