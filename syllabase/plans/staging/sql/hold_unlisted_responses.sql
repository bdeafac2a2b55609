-- The plan and markup answers that came before the first load that lists them.
WITH answers AS (
    SELECT feed, response_id, request_key, id, turn, load_date AS held_on,
        CASE feed
            WHEN 'plan_responses'
            THEN (SELECT min(p.load_date) FROM delivered_plans p WHERE p.id = a.id)
            ELSE (SELECT min(e.load_date) FROM listed_entries e
                WHERE e.discipline_code = a.request_key)
        END AS released_on
    FROM landed_records a WHERE feed IN ('plan_responses', 'markup_responses')
), winners AS (
    SELECT turn FROM (SELECT *, (ap_isu_id, on_check, laboriousness, fields) AS content
        FROM delivered_details WHERE id IN (SELECT id FROM delivered_plans))
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY turn)
    UNION ALL SELECT turn FROM current_markup
)
SELECT * EXCLUDE (turn), turn IN (SELECT turn FROM winners) AS in_final_table
FROM answers WHERE released_on IS NULL OR released_on > held_on
