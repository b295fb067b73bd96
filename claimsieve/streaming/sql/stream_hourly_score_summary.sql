-- The distinct updates of each UTC hour once all have arrived.
SELECT to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
       count(*) AS total_scores,
       count(*) FILTER (score > 0.5) AS fraud_detected,
       count(*) FILTER (score >= 0.7) AS high_risk_scores,
       round(avg(score)::DECIMAL(28, 12), 4)::DECIMAL(5, 4) AS avg_score
FROM (SELECT DISTINCT * FROM score_updates)
WHERE score IS NOT NULL AND scored_at IS NOT NULL
GROUP BY ALL
