-- The keys that are missing from their feed's newest load.
WITH loads AS (
    SELECT feed, load_date FROM screened_responses
    UNION SELECT 'unit_listings', fetched_at::DATE FROM unit_listings
), sightings AS (
    SELECT feed, id, load_date FROM landed_records WHERE feed LIKE '%pages'
    UNION SELECT 'unit_listings', fak_id, fetched_at::DATE FROM unit_listings
)
SELECT feed, id, last_seen, loads_seen, count(*) AS loads_missed
FROM (SELECT feed, id, max(load_date) AS last_seen, count(*) AS loads_seen
    FROM sightings GROUP BY ALL)
JOIN loads USING (feed) WHERE load_date > last_seen GROUP BY ALL
