-- include: current_state
SELECT
    (SELECT count(*) FROM silver) AS total_rows,
    (SELECT max(report_date) FROM silver) AS latest_report,
    (SELECT count(*) FROM (SELECT recall_number FROM silver GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT count(*) FROM (SELECT recall_number FROM silver GROUP BY ALL HAVING count(*) > 1)) = 0 AS passed,
    (SELECT count(*) FROM silver WHERE recall_number = 'N/A') AS na_recall_numbers,
    (SELECT CAST(sum(CASE WHEN report_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM silver) AS null_report_date,
    (SELECT CAST(sum(CASE WHEN recall_initiation_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM silver) AS null_initiation_date,
    (SELECT min(lag_days) FROM lags) AS min_lag,
    (SELECT avg(lag_days) FROM lags) AS avg_lag,
    (SELECT max(lag_days) FROM lags) AS max_lag,
    (SELECT count(*) FROM lags) AS lag_rows
