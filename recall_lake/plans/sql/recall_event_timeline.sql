-- include: current_state
, compared AS (
    SELECT recall_number, CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS day,
           row_number() OVER w > 1 AND lag(row(status, state, classification, recalling_firm, product_description, reason_for_recall, recall_initiation_date, report_date, center_classification_date, termination_date)) OVER w IS DISTINCT FROM row(status, state, classification, recalling_firm, product_description, reason_for_recall, recall_initiation_date, report_date, center_classification_date, termination_date) AS changed
    FROM copies WHERE recall_number <> 'N/A'
    WINDOW w AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
),
recalls AS (
    SELECT recall_number, min(day) FILTER (changed) AS first_day, max(day) FILTER (changed) AS last_day
    FROM compared GROUP BY recall_number
)
SELECT event_id, count(*) AS recalls, count(first_day) AS changed_recalls, min(first_day) AS first_changed, max(last_day) AS last_changed
FROM recalls JOIN latest USING (recall_number) WHERE event_id IS NOT NULL GROUP BY event_id
