-- include: current_state
SELECT count(*) AS total_rows, max(report_date) AS latest_report FROM silver
