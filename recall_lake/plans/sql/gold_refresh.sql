-- include: current_state
SELECT 'recalls_by_year_class' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT year(report_date), classification FROM silver WHERE report_date IS NOT NULL)) AS row_count
UNION ALL SELECT 'recalls_by_state', (SELECT count(DISTINCT state) FROM silver)
UNION ALL SELECT 'recalls_by_firm', (SELECT least(20, count(DISTINCT recalling_firm)) FROM silver)
UNION ALL SELECT 'recalls_by_hazard', (SELECT count(*) FROM (SELECT DISTINCT year(report_date), hazard_category FROM silver WHERE report_date IS NOT NULL))
UNION ALL SELECT 'disclosure_lag', (SELECT count(*) FROM lags)
UNION ALL SELECT 'latest_class_one', (SELECT least(25, count(*)) FROM silver WHERE classification = 'Class I')
