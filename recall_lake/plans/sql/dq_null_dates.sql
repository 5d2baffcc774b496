-- include: current_state
SELECT CAST(sum(CASE WHEN report_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_report_date,
       CAST(sum(CASE WHEN recall_initiation_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_initiation_date
FROM silver
