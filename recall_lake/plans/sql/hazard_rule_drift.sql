WITH c AS (
    SELECT recall_number, hazard_category AS stored_category, reason_for_recall,
        CASE
            WHEN contains(lower(reason_for_recall), 'undeclared') OR contains(lower(reason_for_recall), 'does not declare')
              OR contains(lower(reason_for_recall), 'do not declare') OR contains(lower(reason_for_recall), 'not declared')
              OR contains(lower(reason_for_recall), 'does not list') THEN 'allergen'
            WHEN contains(lower(reason_for_recall), 'salmonella') OR contains(lower(reason_for_recall), 'listeria')
              OR contains(lower(reason_for_recall), 'botulinum') OR contains(lower(reason_for_recall), 'e. coli')
              OR contains(lower(reason_for_recall), 'cyclospora') OR contains(lower(reason_for_recall), 'patulin')
              OR contains(lower(reason_for_recall), 'giardia') OR contains(lower(reason_for_recall), 'norovirus') THEN 'pathogen'
            WHEN contains(lower(reason_for_recall), 'foreign object') OR contains(lower(reason_for_recall), 'foreign material')
              OR contains(lower(reason_for_recall), 'metal') OR contains(lower(reason_for_recall), 'plastic')
              OR contains(lower(reason_for_recall), 'glass') THEN 'foreign_material'
            ELSE 'other'
        END AS current_category
    FROM stored_recalls
)
SELECT recall_number, stored_category, current_category, reason_for_recall FROM c WHERE stored_category <> current_category
