-- include: current_state
SELECT CAST(year(report_date) AS INTEGER) AS year, classification, count(*) AS recall_count
FROM silver WHERE report_date IS NOT NULL
GROUP BY ALL ORDER BY year, classification NULLS FIRST
