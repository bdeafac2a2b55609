-- Per academic year and unit, the disciplines that active plans are taught, and how ready they are.
WITH years (academic_year, masters, bachelors) AS (
    VALUES ('2022/2023', '2020', '2018'), ('2023/2024', '2021', '2019')
), active AS (
    SELECT DISTINCT academic_year, plan_id
    FROM listed_external_ids l JOIN stg_plan_description d ON d.id = l.external_id, years
    WHERE selection_year > CASE training_period WHEN '2' THEN masters WHEN '4' THEN bachelors END
), answers AS (
    SELECT academic_year, plan_id, @array(r.work_programs) AS items
    FROM landed_records JOIN active ON id = plan_id AND ends_with(request_key, ':' || academic_year)
    WHERE feed = 'year_responses'
    QUALIFY turn = max(turn) OVER (PARTITION BY academic_year, plan_id)
), taught AS (
    SELECT academic_year, plan_id, @integer(e.id) AS wp_id
    FROM (SELECT *, unnest(items) AS e FROM answers)
), counted AS (
    SELECT academic_year, unit_id, unit_title,
        count(DISTINCT t.wp_id) AS disciplines, count(DISTINCT plan_id) AS plans,
        count(DISTINCT t.wp_id) FILTER (wp_status = 'одобрено') AS approved,
        count(DISTINCT t.wp_id) FILTER (
            t.wp_id IN (SELECT wp_id FROM dds_disciplines WHERE wp_description <> '')) AS annotated
    FROM taught t LEFT JOIN cdm_disciplines c ON c.wp_id = t.wp_id
    WHERE t.wp_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, approved / disciplines AS approved_share, annotated / disciplines AS annotated_share
FROM counted
