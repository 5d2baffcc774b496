-- include: current_state
, ordered AS (
    SELECT *, lag(source_key) OVER w IS NOT NULL AS has_prev,
           lag(status) OVER w AS p_status, lag(state) OVER w AS p_state, lag(classification) OVER w AS p_classification,
           lag(recalling_firm) OVER w AS p_recalling_firm, lag(product_description) OVER w AS p_product_description,
           lag(reason_for_recall) OVER w AS p_reason_for_recall, lag(recall_initiation_date) OVER w AS p_recall_initiation_date,
           lag(report_date) OVER w AS p_report_date, lag(center_classification_date) OVER w AS p_center_classification_date,
           lag(termination_date) OVER w AS p_termination_date
    FROM copies WHERE recall_number <> 'N/A'
    WINDOW w AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
),
changes AS (
    SELECT recall_number, 'status' AS field, source_key, source_pos, p_status AS old_value, status AS new_value FROM ordered WHERE has_prev AND status IS DISTINCT FROM p_status
    UNION ALL SELECT recall_number, 'state', source_key, source_pos, p_state, state FROM ordered WHERE has_prev AND state IS DISTINCT FROM p_state
    UNION ALL SELECT recall_number, 'classification', source_key, source_pos, p_classification, classification FROM ordered WHERE has_prev AND classification IS DISTINCT FROM p_classification
    UNION ALL SELECT recall_number, 'recalling_firm', source_key, source_pos, p_recalling_firm, recalling_firm FROM ordered WHERE has_prev AND recalling_firm IS DISTINCT FROM p_recalling_firm
    UNION ALL SELECT recall_number, 'product_description', source_key, source_pos, p_product_description, product_description FROM ordered WHERE has_prev AND product_description IS DISTINCT FROM p_product_description
    UNION ALL SELECT recall_number, 'reason_for_recall', source_key, source_pos, p_reason_for_recall, reason_for_recall FROM ordered WHERE has_prev AND reason_for_recall IS DISTINCT FROM p_reason_for_recall
    UNION ALL SELECT recall_number, 'recall_initiation_date', source_key, source_pos, p_recall_initiation_date, recall_initiation_date FROM ordered WHERE has_prev AND recall_initiation_date IS DISTINCT FROM p_recall_initiation_date
    UNION ALL SELECT recall_number, 'report_date', source_key, source_pos, p_report_date, report_date FROM ordered WHERE has_prev AND report_date IS DISTINCT FROM p_report_date
    UNION ALL SELECT recall_number, 'center_classification_date', source_key, source_pos, p_center_classification_date, center_classification_date FROM ordered WHERE has_prev AND center_classification_date IS DISTINCT FROM p_center_classification_date
    UNION ALL SELECT recall_number, 'termination_date', source_key, source_pos, p_termination_date, termination_date FROM ordered WHERE has_prev AND termination_date IS DISTINCT FROM p_termination_date
)
SELECT * FROM changes
