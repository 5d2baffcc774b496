-- include: current_state
, ordered AS (
    SELECT recall_number, source_key, source_pos, classification,
           lag(classification) OVER w AS previous, lag(source_key) OVER w IS NOT NULL AS has_prev
    FROM copies WHERE recall_number <> 'N/A'
    WINDOW w AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
)
SELECT recall_number, previous AS old_class, classification AS new_class,
       CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS changed_on,
       source_key, source_pos, coalesce(classification = 'Class I', false) AS to_class_one
FROM ordered WHERE has_prev AND classification IS DISTINCT FROM previous
