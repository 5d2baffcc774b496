-- include: current_state
SELECT recall_number, reason_for_recall,
       coalesce(contains(lower(reason_for_recall), 'foreign object') OR contains(lower(reason_for_recall), 'foreign material')
         OR contains(lower(reason_for_recall), 'metal') OR contains(lower(reason_for_recall), 'plastic')
         OR contains(lower(reason_for_recall), 'glass'), false) AS is_foreign_material
FROM latest
