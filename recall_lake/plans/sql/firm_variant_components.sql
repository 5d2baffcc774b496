WITH RECURSIVE names AS (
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
)
SELECT name AS recalling_firm, min(other) AS component, count(DISTINCT other) AS component_size
FROM reach GROUP BY name
