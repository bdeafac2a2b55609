-- Every version of every internship.
WITH delivered AS (
    SELECT id, turn, fetched_at, {'title': @text(r.title), 'description': @text(r.description)} AS c
    FROM landed_records WHERE feed = 'practice_pages'
), opening AS (
    SELECT * FROM delivered QUALIFY c IS DISTINCT FROM lag(c) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, (row_number() OVER w)::INT AS version, c.title, c.description, fetched_at AS valid_from,
    lead(turn) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY id ORDER BY turn)
