-- include: current_state
SELECT recall_number, reason_for_recall,
       coalesce(contains(lower(reason_for_recall), 'undeclared') OR contains(lower(reason_for_recall), 'does not declare')
         OR contains(lower(reason_for_recall), 'do not declare') OR contains(lower(reason_for_recall), 'not declared')
         OR contains(lower(reason_for_recall), 'does not list'), false) AS is_allergen
FROM latest
