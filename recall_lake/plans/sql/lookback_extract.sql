SELECT 'daily_20260924_20261007' AS batch_label, recall_number, status, report_date, reason_for_recall FROM feed_records
WHERE regexp_full_match(report_date, '[0-9]{8}') AND substr(report_date, 1, 4) <> '0000'
  AND CAST(try_strptime(report_date, '%Y%m%d') AS DATE) BETWEEN DATE '2026-09-24' AND DATE '2026-10-07'
