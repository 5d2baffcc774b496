-- include: current_state
SELECT recall_number, reason_for_recall, hazard_category FROM silver
