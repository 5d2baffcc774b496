-- include: current_state
SELECT recalling_firm, count(*) AS recall_count FROM silver WHERE recalling_firm IS NOT NULL
GROUP BY ALL ORDER BY recall_count DESC, recalling_firm LIMIT 20
