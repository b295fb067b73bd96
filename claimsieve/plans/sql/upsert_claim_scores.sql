-- The score table after each claim's winning update.
WITH winners AS (
    SELECT DISTINCT ON (claim_id) *
    FROM score_updates
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY scored_at DESC, update_id DESC
)
SELECT claim_id, coalesce(winners.score, claim_scores.score) AS score, scored_at,
       CASE WHEN claim_scores.claim_id IS NULL THEN 'inserted'
            WHEN winners.claim_id IS NULL THEN 'kept' ELSE 'updated' END AS change_type
FROM claim_scores FULL JOIN winners USING (claim_id)
