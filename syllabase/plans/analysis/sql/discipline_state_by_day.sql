-- The disciplines' states at the end of every day.
WITH days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM log_entries WHERE id IS NOT NULL
), states AS (
    SELECT * FROM days JOIN log_entries ON update_ts::DATE <= day WHERE id IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY day, id)
)
SELECT day, count(*) AS disciplines, count(*) FILTER (approved) AS approved,
    count(*) FILTER (annotated) AS annotated,
    count(*) FILTER (approved) / count(*) AS approved_share,
    count(*) FILTER (annotated) / count(*) AS annotated_share
FROM states GROUP BY day
