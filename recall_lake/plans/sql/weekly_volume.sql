-- include: current_state
SELECT report_date, count(*) AS recalls, count(*) FILTER (WHERE classification = 'Class I') AS class_one,
       count(*) FILTER (WHERE hazard_category = 'pathogen') AS pathogen
FROM silver WHERE report_date IS NOT NULL GROUP BY ALL
