-- For each of the two trends, each discipline's latest row that counts and whether it is a hit.
SELECT 'approval' AS trend, id AS wp_id, update_ts, approved AS hit FROM log_entries
WHERE id IS NOT NULL AND status IS NOT NULL QUALIFY turn = max(turn) OVER (PARTITION BY id)
UNION ALL SELECT 'annotation', id, update_ts, annotated FROM log_entries
WHERE id IS NOT NULL QUALIFY turn = max(turn) OVER (PARTITION BY id)
