-- Each editor's open work.
SELECT editor_id, count(DISTINCT d.wp_id) AS disciplines, count(DISTINCT e.wp_id) AS in_plans,
    count(DISTINCT e.wp_id) FILTER (status IS DISTINCT FROM 'AC') AS unapproved,
    count(DISTINCT e.wp_id) FILTER (coalesce(description, '') = '') AS unannotated,
    count(DISTINCT plan_id) FILTER (status IS DISTINCT FROM 'AC') AS plans_waiting
FROM dds_discipline_editors d LEFT JOIN current_entries e ON e.wp_id = d.wp_id
WHERE editor_id IS NOT NULL AND d.wp_id IS NOT NULL GROUP BY editor_id
