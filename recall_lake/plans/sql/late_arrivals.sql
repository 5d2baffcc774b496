-- include: current_state
, first_daily AS (
    SELECT recall_number,
           min(CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)) AS first_daily
    FROM copies
    WHERE starts_with(regexp_extract(source_key, '/recalls_([^/]*)\.json$', 1), 'daily_') AND recall_number <> 'N/A'
    GROUP BY recall_number
)
SELECT s.recall_number, s.report_date, f.first_daily, CAST(date_diff('day', s.report_date, f.first_daily) AS INTEGER) AS days_to_land
FROM silver s JOIN first_daily f USING (recall_number)
WHERE s.report_date IS NOT NULL
