-- include: current_state
SELECT source_key, CAST(rank() OVER (PARTITION BY source_key ORDER BY source_pos) - 1 AS BIGINT) AS source_pos,
       recall_number, report_date
FROM copies
