-- include: current_state
SELECT * FROM copies
WINDOW w AS (PARTITION BY recall_number ORDER BY source_key, source_pos)
QUALIFY row_number() OVER w = 1 OR lag(row(status, state, classification, recalling_firm, product_description, reason_for_recall, recall_initiation_date, report_date, center_classification_date, termination_date, event_id, city, country, postal_code, voluntary_mandated, initial_firm_notification, distribution_pattern, product_quantity, code_info, product_type)) OVER w IS DISTINCT FROM row(status, state, classification, recalling_firm, product_description, reason_for_recall, recall_initiation_date, report_date, center_classification_date, termination_date, event_id, city, country, postal_code, voluntary_mandated, initial_firm_notification, distribution_pattern, product_quantity, code_info, product_type)
