-- Per plan and teaching unit, its disciplines and their editors.
WITH taught AS (
    SELECT year, app_isu_id, unit_id, unit_title, approved, wp_id, editor_id, editor_name
    FROM (
        SELECT year, app_isu_id, max(verified::INT) AS approved FROM judged_plan_rows
        WHERE app_isu_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN dds_discipline_plans ON up_id = app_isu_id AND wp_id IS NOT NULL
    LEFT JOIN cdm_disciplines USING (wp_id) LEFT JOIN cdm_discipline_editors USING (wp_id)
)
SELECT year, app_isu_id AS edu_program_id, unit_id, unit_title, approved,
    count(DISTINCT wp_id) AS disciplines,
    string_agg(editor_name, ', ' ORDER BY editor_name)
        FILTER (editor_id IS NOT NULL AND mention = 1) AS editor_names
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, app_isu_id, unit_id, editor_id) AS mention
    FROM taught)
GROUP BY ALL
