-- The moves between statuses.
SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
    count(DISTINCT id) AS disciplines, sum(micros) / 1000000 / 86400 / count(*) AS mean_days
FROM finished_spells GROUP BY ALL
