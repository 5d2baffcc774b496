-- include: current_state
SELECT recall_number, recalling_firm, recall_initiation_date, report_date, lag_days
FROM lags ORDER BY lag_days DESC, recall_number LIMIT 5
