-- How many of each plan's disciplines pass each of four checks.
WITH checked AS (
    SELECT plan_id, wp_id, bool_or(status = 'AC') AS a, bool_or(description <> '') AS b,
        wp_id IN (SELECT id FROM current_markup WHERE len(needs) > 0 AND len(teaches) > 0) AS c,
        wp_id IN (SELECT wp_id FROM current_editors WHERE id IS NOT NULL) AS d
    FROM current_entries WHERE wp_id IS NOT NULL GROUP BY plan_id, wp_id
)
SELECT id AS plan_id, count(wp_id) AS disciplines, count(*) FILTER (a) AS approved,
    count(*) FILTER (b) AS annotated, count(*) FILTER (c) AS marked_up,
    count(*) FILTER (d) AS with_editor, count(*) FILTER (a AND b AND c AND d) AS ready
FROM current_plans LEFT JOIN checked ON plan_id = id GROUP BY id
