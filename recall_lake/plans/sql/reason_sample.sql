-- include: current_state
SELECT source_key, source_pos, classification, reason_for_recall FROM copies
WHERE regexp_full_match(report_date, '[0-9]{8}') AND substr(report_date, 1, 4) <> '0000'
  AND CAST(try_strptime(report_date, '%Y%m%d') AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
ORDER BY source_key, source_pos LIMIT 40
