SELECT source_key, source_pos, count(*) AS copies FROM recall_versions GROUP BY ALL HAVING count(*) > 1
