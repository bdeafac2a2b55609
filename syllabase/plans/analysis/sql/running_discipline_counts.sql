-- Every log entry with the totals up to its time.
SELECT entry_id, id, update_ts, count(*) OVER w AS running_total,
    count(*) FILTER (approved) OVER w AS running_approved,
    count(*) FILTER (annotated) OVER w AS running_annotated
FROM log_entries WINDOW w AS (ORDER BY update_ts)
