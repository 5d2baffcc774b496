WITH r AS (
    SELECT *, replace(lower(trim(reviewed_category)), ' ', '_') AS label FROM reviewed_hazards
),
latest AS (
    SELECT recall_number, label AS latest_label,
           row_number() OVER (PARTITION BY recall_number ORDER BY reviewed_at DESC, review_id DESC) AS n
    FROM r
)
SELECT g.recall_number, g.reviews, g.labels, g.reviewers, l.latest_label
FROM (
    SELECT recall_number, count(*) AS reviews, list_sort(list_distinct(list(label))) AS labels,
           list_sort(list_distinct(list(reviewer))) AS reviewers
    FROM r GROUP BY recall_number
) g JOIN latest l ON g.recall_number = l.recall_number AND l.n = 1
WHERE len(g.labels) > 1
