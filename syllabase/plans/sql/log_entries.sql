-- The change log without copies; `turn` is an entry's place in time order.
SELECT *, status IS NOT DISTINCT FROM 'AC' AS approved,
    coalesce(description, '') <> '' AS annotated,
    row_number() OVER (ORDER BY update_ts, entry_id) AS turn
FROM (SELECT DISTINCT * FROM discipline_log)
