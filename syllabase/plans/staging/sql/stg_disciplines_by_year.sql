-- Per load, the disciplines that each active cohort is taught in 2022/2023.
WITH answers AS (
    SELECT *, @array(r.work_programs) AS items FROM landed_records
    WHERE feed = 'year_responses' AND ends_with(request_key, ':2022/2023')
        AND id IN (SELECT plan_id FROM active_plans)
    QUALIFY turn = max(turn) OVER (PARTITION BY id, load_date)
)
SELECT load_date, id, position, @integer(r.ap_isu_id) AS ap_isu_id, @text(r.title) AS title,
    @integer(e.id) AS wp_id, @text(e.discipline_code) AS discipline_code,
    json_normalize(e)::VARCHAR AS work_programs
FROM (SELECT *, generate_subscripts(items, 1)::INT AS position, unnest(items) AS e FROM answers)
