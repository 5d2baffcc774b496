SELECT source_key, source_pos, recall_number, status, state, classification, recalling_firm, product_description,
       reason_for_recall, recall_initiation_date, report_date, center_classification_date, termination_date
FROM recall_versions
