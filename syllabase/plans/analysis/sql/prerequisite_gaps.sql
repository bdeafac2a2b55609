-- The needed skills that no other discipline of the same plan teaches.
WITH needing AS (
    SELECT DISTINCT plan_id, wp_id, unnest(needs).id AS skill
    FROM current_entries JOIN current_markup ON id = wp_id
), teaching AS (
    SELECT DISTINCT plan_id, wp_id, unnest(teaches).id AS skill
    FROM current_entries JOIN current_markup ON id = wp_id
), checked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM teaching t
        WHERE t.plan_id = n.plan_id AND t.skill = n.skill AND t.wp_id <> n.wp_id) AS gap
    FROM needing n WHERE skill IS NOT NULL
)
SELECT plan_id, wp_id, count(*) AS needed, count(*) FILTER (gap) AS missing,
    string_agg(skill::VARCHAR, ',' ORDER BY skill) FILTER (gap) AS missing_ids
FROM checked GROUP BY ALL HAVING missing > 0
