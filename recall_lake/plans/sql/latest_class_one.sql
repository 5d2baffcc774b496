-- include: current_state
SELECT recall_number, recalling_firm, state, product_description, reason_for_recall, hazard_category, report_date, status
FROM silver WHERE classification = 'Class I'
ORDER BY report_date DESC NULLS LAST, recall_number LIMIT 25
