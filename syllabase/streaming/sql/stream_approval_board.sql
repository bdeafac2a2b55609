-- The disciplines by unit and latest status.
WITH states AS (
    SELECT * FROM log_entries WHERE id IS NOT NULL QUALIFY turn = max(turn) OVER (PARTITION BY id)
)
SELECT fak_id AS unit_id, status, count(*) AS disciplines, count(*) FILTER (annotated) AS annotated
FROM states LEFT JOIN (SELECT DISTINCT fak_id, wp_id FROM current_unit_rows) ON wp_id = id
GROUP BY fak_id, status
