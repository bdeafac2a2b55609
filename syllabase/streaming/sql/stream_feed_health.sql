-- The keyed feeds' failures per hour.
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (status_code IS DISTINCT FROM 200) AS http_failures,
    count(reason) FILTER (status_code = 200) AS bad_bodies,
    (http_failures + bad_bodies) / responses AS failure_share
FROM screened_responses WHERE feed LIKE '%responses' GROUP BY feed, hour_start
