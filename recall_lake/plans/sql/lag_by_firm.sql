-- include: current_state
SELECT recalling_firm, count(*) AS lag_rows, avg(lag_days) AS avg_lag, max(lag_days) AS max_lag
FROM lags WHERE recalling_firm IS NOT NULL GROUP BY ALL
