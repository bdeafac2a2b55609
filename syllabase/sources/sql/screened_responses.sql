-- Every landed response once, with its parsed body and, if it is unusable, the reason.
WITH landed AS (
    SELECT 'plan_pages' AS feed, * FROM plan_pages
    UNION SELECT 'practice_pages', * FROM practice_pages
    UNION SELECT 'course_pages', * FROM course_pages
    UNION SELECT 'plan_responses', * FROM plan_responses
    UNION SELECT 'markup_responses', * FROM markup_responses
    UNION SELECT 'year_responses', * FROM year_responses
    UNION SELECT 'discipline_responses', * FROM discipline_responses
), parsed AS (
    SELECT *, fetched_at::DATE AS load_date, @json(body) AS doc FROM landed
)
SELECT *, CASE
    WHEN status_code IS NULL THEN 'no_answer'
    WHEN status_code <> 200 THEN 'http_error'
    WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN doc IS NULL THEN 'malformed'
    WHEN feed LIKE '%pages' AND json_type(doc, '$.results') = 'ARRAY' THEN NULL
    WHEN feed NOT LIKE '%pages' AND @integer(doc.id) IS NOT NULL THEN NULL
    WHEN @text(doc.detail) = 'Not found.' THEN 'not_found'
    ELSE 'missing_key' END AS reason
FROM parsed
