-- include: current_state
, ordered AS (
    SELECT *, CASE WHEN lag(source_key) OVER w IS NULL THEN true
                   ELSE (status IS DISTINCT FROM lag(status) OVER w OR state IS DISTINCT FROM lag(state) OVER w
                         OR classification IS DISTINCT FROM lag(classification) OVER w
                         OR recalling_firm IS DISTINCT FROM lag(recalling_firm) OVER w
                         OR product_description IS DISTINCT FROM lag(product_description) OVER w
                         OR reason_for_recall IS DISTINCT FROM lag(reason_for_recall) OVER w
                         OR recall_initiation_date IS DISTINCT FROM lag(recall_initiation_date) OVER w
                         OR report_date IS DISTINCT FROM lag(report_date) OVER w
                         OR center_classification_date IS DISTINCT FROM lag(center_classification_date) OVER w
                         OR termination_date IS DISTINCT FROM lag(termination_date) OVER w) END AS fresh
    FROM copies WHERE recall_number <> 'N/A'
    WINDOW w AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
),
starts AS (
    SELECT recall_number, source_key, source_pos, status, classification, termination_date, reason_for_recall,
           CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS valid_from
    FROM ordered WHERE fresh
)
SELECT recall_number,
       CAST(row_number() OVER v AS INTEGER) AS version,
       valid_from,
       lead(valid_from) OVER v AS valid_to,
       lead(source_key) OVER v IS NULL AS is_current,
       status, classification, termination_date, reason_for_recall
FROM starts
WINDOW v AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
