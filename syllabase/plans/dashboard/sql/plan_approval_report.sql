-- Plans with the unit and editors of the discipline that has the same id.
SELECT year, qualification AS education_level, app_isu_id AS edu_program_id, on_check,
    unit_title AS discipline_unit, unit_title AS edu_program_unit, verified::INT AS approved,
    string_agg(editor_name, ', ' ORDER BY editor_name) AS editor_names
FROM judged_plan_rows LEFT JOIN cdm_disciplines ON wp_id = app_isu_id
LEFT JOIN cdm_discipline_editors USING (wp_id)
WHERE app_isu_id IS NOT NULL GROUP BY ALL ORDER BY year
