-- Every ended stay of a discipline in one status.
WITH starts AS (
    SELECT * FROM log_entries WHERE id IS NOT NULL
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, status, lead(status) OVER w AS next_status,
    epoch_us(lead(update_ts) OVER w) - epoch_us(update_ts) AS micros
FROM starts WINDOW w AS (PARTITION BY id ORDER BY turn) QUALIFY micros IS NOT NULL
