-- The log by discipline, newest first.
SELECT row_number() OVER (ORDER BY id NULLS LAST, turn DESC) AS position, entry_id, id,
    discipline_code, status, update_ts,
    id IS NOT NULL AND turn = max(turn) OVER (PARTITION BY id) AS is_latest
FROM log_entries ORDER BY position
