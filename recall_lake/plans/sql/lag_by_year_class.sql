-- include: current_state
SELECT CAST(year(report_date) AS INTEGER) AS year, classification, count(*) AS lag_rows, min(lag_days) AS min_lag,
       avg(lag_days) AS avg_lag, max(lag_days) AS max_lag
FROM lags GROUP BY ALL
