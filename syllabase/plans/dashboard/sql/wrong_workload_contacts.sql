-- The shown plans with wrong credits and the editors of their disciplines.
WITH contacts AS (
    SELECT up_id, wp_id, editor_id, editor_name
    FROM dds_discipline_plans JOIN cdm_discipline_editors USING (wp_id) WHERE editor_id IS NOT NULL
)
SELECT year, app_isu_id, qualification, laboriousness, editor_id, editor_name,
    count(DISTINCT wp_id) AS disciplines
FROM judged_plan_rows LEFT JOIN contacts ON up_id = app_isu_id
WHERE wrong AND year IN (2023, 2024) AND app_isu_id IS NOT NULL GROUP BY ALL
