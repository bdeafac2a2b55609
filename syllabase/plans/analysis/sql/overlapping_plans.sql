-- The pairs of plans that share at least four fifths of their disciplines.
WITH taught AS (
    SELECT *, count(*) OVER (PARTITION BY plan_id) AS size
    FROM (SELECT DISTINCT plan_id, wp_id FROM current_entries WHERE wp_id IS NOT NULL)
)
SELECT a.plan_id AS plan_a, b.plan_id AS plan_b, count(*) AS shared,
    a.size + b.size - shared AS combined, shared / combined AS overlap
FROM taught a JOIN taught b ON a.wp_id = b.wp_id AND a.plan_id < b.plan_id
GROUP BY a.plan_id, b.plan_id, a.size, b.size HAVING 5 * shared >= 4 * combined
