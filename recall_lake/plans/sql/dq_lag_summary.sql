-- include: current_state
SELECT min(lag_days) AS min_lag, avg(lag_days) AS avg_lag, max(lag_days) AS max_lag, count(*) AS rows_in_table FROM lags
