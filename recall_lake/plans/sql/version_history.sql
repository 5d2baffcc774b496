-- include: current_state
SELECT recall_number, count(*) AS copies, count(DISTINCT source_key) AS objects,
       count(DISTINCT CASE WHEN starts_with(regexp_extract(source_key, '/recalls_([^/]*)\.json$', 1), 'daily_') THEN source_key END) AS daily_objects,
       min(CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)) AS first_ingest,
       max(CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)) AS last_ingest,
       count(DISTINCT status) AS statuses
FROM copies GROUP BY recall_number
