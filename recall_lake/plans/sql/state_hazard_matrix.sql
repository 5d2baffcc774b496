-- include: current_state
SELECT state, hazard_category, count(*) AS recall_count FROM silver WHERE state IS NOT NULL GROUP BY ALL
