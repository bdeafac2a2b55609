-- The keys to request from each keyed feed.
WITH answered AS (SELECT max(discipline_code) AS mark FROM delivered_markup)
SELECT 'plan_responses' AS feed, id::VARCHAR AS request_key FROM delivered_plans
UNION SELECT 'discipline_responses', id::VARCHAR FROM listed_entries WHERE id IS NOT NULL
UNION SELECT 'year_responses', plan_id || ':2022/2023' FROM active_plans
UNION SELECT 'markup_responses', discipline_code FROM listed_entries
WHERE @number(discipline_code) IS NOT NULL
    AND (@number(discipline_code) > (SELECT mark FROM answered)) IS NOT FALSE
