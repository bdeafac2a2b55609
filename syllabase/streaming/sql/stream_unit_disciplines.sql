-- The versions of the unit lists once everything has arrived.
WITH deliveries AS (
    SELECT fak_id, fetched_at, count(wp_list) AS row_count,
        list([fak_title, wp_list] ORDER BY fak_title, wp_list) AS content
    FROM unit_listings GROUP BY fak_id, fetched_at
), opening AS (
    SELECT * FROM deliveries
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY fak_id ORDER BY fetched_at)
)
SELECT fak_id, (row_number() OVER w)::INT AS version, fetched_at AS valid_from, row_count,
    lead(fetched_at) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY fak_id ORDER BY fetched_at)
