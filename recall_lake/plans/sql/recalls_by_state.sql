-- include: current_state
SELECT state, count(*) AS recall_count FROM silver WHERE state IS NOT NULL
GROUP BY ALL ORDER BY recall_count DESC, state
