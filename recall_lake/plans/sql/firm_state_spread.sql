-- include: current_state, recursive
, names AS (
    SELECT DISTINCT recalling_firm AS name FROM recall_versions WHERE recalling_firm IS NOT NULL
),
pairs AS (
    SELECT DISTINCT event_id, recalling_firm AS name FROM recall_versions
    WHERE recalling_firm IS NOT NULL AND event_id IS NOT NULL
),
edges AS (
    SELECT DISTINCT a.name AS src, b.name AS dst FROM pairs a JOIN pairs b ON a.event_id = b.event_id
),
reach(name, other) AS (
    SELECT name, name FROM names
    UNION
    SELECT r.name, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
components AS (
    SELECT name AS recalling_firm, min(other) AS component FROM reach GROUP BY name
)
SELECT c.component, count(DISTINCT s.recalling_firm) AS spellings, count(*) AS recalls,
       coalesce(list_sort(list_distinct(list(s.state) FILTER (WHERE s.state IS NOT NULL))), CAST([] AS VARCHAR[])) AS states,
       CAST(min(year(s.report_date)) AS INTEGER) AS first_year, CAST(max(year(s.report_date)) AS INTEGER) AS last_year
FROM silver s JOIN components c ON s.recalling_firm = c.recalling_firm
GROUP BY c.component
