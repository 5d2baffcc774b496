SELECT DISTINCT recall_number, report_date, status FROM feed_records f
WHERE recall_number <> 'N/A'
  AND NOT EXISTS (SELECT 1 FROM recall_versions v WHERE ends_with(v.source_key, '.json') AND v.recall_number = f.recall_number)
