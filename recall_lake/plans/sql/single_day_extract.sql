SELECT 'daily_20260923_20260923' AS batch_label, recall_number, status, report_date, reason_for_recall FROM feed_records
WHERE regexp_full_match(report_date, '[0-9]{8}') AND CAST(try_strptime(report_date, '%Y%m%d') AS DATE) = DATE '2026-09-23'
