-- Every version of every online course.
WITH opening AS (
    SELECT * FROM delivered_courses
    QUALIFY (title, institution, topics)
        IS DISTINCT FROM lag((title, institution, topics)) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, (row_number() OVER w)::INT AS version, title,
    to_json(o.institution)::VARCHAR AS institution,
    to_json(topics)::VARCHAR AS topic_with_online_course, o.institution.title AS institution_title,
    len(topics)::INT AS topic_count, fetched_at AS valid_from,
    lead(turn) OVER w IS NULL AS is_current
FROM opening o WINDOW w AS (PARTITION BY id ORDER BY turn)
