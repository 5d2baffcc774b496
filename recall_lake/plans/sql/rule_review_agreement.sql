-- include: current_state
, r AS (
    SELECT recall_number, replace(lower(trim(reviewed_category)), ' ', '_') AS reviewed_category,
           row_number() OVER (PARTITION BY recall_number ORDER BY reviewed_at DESC, review_id DESC) AS n
    FROM reviewed_hazards
)
SELECT s.hazard_category AS rule_category, r.reviewed_category, count(*) AS recalls
FROM silver s JOIN r ON s.recall_number = r.recall_number AND r.n = 1 GROUP BY ALL
