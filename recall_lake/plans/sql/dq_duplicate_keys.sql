-- include: current_state
SELECT recall_number, count(*) AS copies FROM copies GROUP BY ALL HAVING count(*) > 1
