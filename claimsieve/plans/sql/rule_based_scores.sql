-- The checklist's verdict on each new claim.
SELECT intake_id, points AS fraud_probability,
       if(points < 0.3, 'Low', if(points < 0.7, 'Medium', 'High')) AS risk_level,
       (2 * least(points, 1 - points))::DECIMAL(3, 2) AS confidence,
       if(points <= 0.3, 'normal', if(points <= 0.5, 'verify', 'review')) AS next_action
FROM ${checklist_points}
WHERE intake_id IS NOT NULL
