-- include: current_state
SELECT recall_number, reason_for_recall,
       coalesce(contains(lower(reason_for_recall), 'salmonella') OR contains(lower(reason_for_recall), 'listeria')
         OR contains(lower(reason_for_recall), 'botulinum') OR contains(lower(reason_for_recall), 'e. coli')
         OR contains(lower(reason_for_recall), 'cyclospora') OR contains(lower(reason_for_recall), 'patulin')
         OR contains(lower(reason_for_recall), 'giardia') OR contains(lower(reason_for_recall), 'norovirus'), false) AS is_pathogen
FROM latest
