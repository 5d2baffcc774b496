-- include: current_state
, yc AS (SELECT CAST(year(report_date) AS INTEGER) AS year, classification AS g, count(*) AS c FROM silver WHERE report_date IS NOT NULL GROUP BY ALL),
hz AS (SELECT CAST(year(report_date) AS INTEGER) AS year, hazard_category AS g, count(*) AS c FROM silver WHERE report_date IS NOT NULL GROUP BY ALL),
st AS (SELECT state AS g, count(*) AS c FROM silver WHERE state IS NOT NULL GROUP BY ALL),
fm AS (SELECT recalling_firm AS g, count(*) AS c FROM silver WHERE recalling_firm IS NOT NULL GROUP BY ALL ORDER BY c DESC, g LIMIT 20),
c1 AS (SELECT recall_number AS g, report_date FROM silver WHERE classification = 'Class I' ORDER BY report_date DESC NULLS LAST, recall_number LIMIT 25),
parts AS (
    SELECT 'recalls_by_year_class' AS table_name, row_number() OVER (ORDER BY year DESC, g NULLS FIRST) AS position, year, g AS group_value, c AS recall_count FROM yc
    UNION ALL SELECT 'recalls_by_hazard', row_number() OVER (ORDER BY year DESC, g NULLS FIRST), year, g, c FROM hz
    UNION ALL SELECT 'recalls_by_state', row_number() OVER (ORDER BY c DESC, g), NULL, g, c FROM st
    UNION ALL SELECT 'recalls_by_firm', row_number() OVER (ORDER BY c DESC, g), NULL, g, c FROM fm
    UNION ALL SELECT 'latest_class_one', row_number() OVER (ORDER BY report_date DESC NULLS LAST, g), NULL, g, NULL FROM c1
)
SELECT table_name, CAST(position AS INTEGER) AS position, CAST(year AS INTEGER) AS year, group_value, CAST(recall_count AS BIGINT) AS recall_count
FROM parts WHERE position <= 10
