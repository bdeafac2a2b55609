-- The responses that open a version only with, or only without, the late responses.
WITH marked AS (
    SELECT *, (ap_isu_id, on_check, laboriousness, fields) AS content, EXISTS (
        SELECT 1 FROM delivered_details e
        WHERE e.id = d.id AND e.response_id < d.response_id AND e.fetched_at > d.fetched_at) AS late
    FROM delivered_details d
), timely AS (
    SELECT response_id FROM marked WHERE NOT late
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY turn)
), repaired AS (
    SELECT response_id FROM marked
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY turn)
)
SELECT response_id, id, fetched_at AS valid_from, on_check, laboriousness,
    CASE WHEN response_id IN (FROM repaired) THEN 'added' ELSE 'removed' END AS change
FROM marked WHERE (response_id IN (FROM repaired)) <> (response_id IN (FROM timely))
