-- include: current_state
SELECT hazard_category, count(*) AS recalls FROM silver GROUP BY ALL ORDER BY recalls DESC, hazard_category
