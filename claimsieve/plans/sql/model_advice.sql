-- The recommendations without their wording.
SELECT model_name,
       if(weighted_f1 > 0.8, 'ready', if(weighted_f1 > 0.7, 'acceptable', 'needs_improvement')) AS advice,
       weighted_f1 AS score
FROM ${model_comparison}
WHERE is_best
UNION ALL
SELECT model_name, name, value
FROM (UNPIVOT ${class_report} ON recall_score AS low_fraud_recall, precision_score AS low_fraud_precision)
WHERE class_name = '1' AND value < 0.7
