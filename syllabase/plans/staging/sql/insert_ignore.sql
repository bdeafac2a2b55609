-- Each assessment's first record, and every record without an id.
SELECT record_id, id, tool_name, description, deadline, max_score, wp_id, fetched_at,
    greatest(count(id) OVER (PARTITION BY id) - 1, 0) AS ignored
FROM (SELECT DISTINCT * FROM assessment_records)
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY fetched_at, record_id) = 1
