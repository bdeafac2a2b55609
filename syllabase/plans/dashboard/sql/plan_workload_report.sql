-- Plans with their credit verdict and the editors of the discipline that has the same id.
SELECT year, qualification AS education_level, app_isu_id AS edu_program_id, laboriousness,
    wrong::INT AS incorrect_laboriousness,
    string_agg(editor_name, ', ' ORDER BY editor_name) AS editor_names
FROM judged_plan_rows LEFT JOIN cdm_discipline_editors ON wp_id = app_isu_id
WHERE app_isu_id IS NOT NULL GROUP BY ALL ORDER BY year
