-- The disciplines in at least one in fifty plan records.
SELECT id AS wp_id, count(DISTINCT turn) AS records FROM listed_entries WHERE id IS NOT NULL
GROUP BY id HAVING 50 * records >= (SELECT count(*) FROM delivered_plans)
