-- include: current_state
, seen AS (
    SELECT recall_number, status, report_date,
           CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS last_seen
    FROM latest WHERE status = 'Ongoing'
)
SELECT recall_number, status, report_date, last_seen, CAST(date_diff('day', last_seen, DATE '2026-10-08') AS INTEGER) AS days_since_seen
FROM seen WHERE date_diff('day', last_seen, DATE '2026-10-08') > 180
