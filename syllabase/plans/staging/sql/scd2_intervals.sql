-- Every fetched syllabus with the time until the next fetch.
WITH fetches AS (
    SELECT * FROM landed_records WHERE feed = 'discipline_responses'
    QUALIFY turn = min(turn) OVER (PARTITION BY id, fetched_at)
)
SELECT id, fetched_at AS effective_from,
    lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS effective_to,
    effective_to IS NULL AS is_current, @text(r.title) AS title,
    @text(r.expertise_status) AS expertise_status
FROM fetches
