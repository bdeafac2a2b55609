-- The four slice values that belong to each shown plan row.
SELECT app_isu_id, verified, wrong,
    unnest(['programme', 'level', 'academic_year', 'programme_unit']) AS slice,
    unnest([app_isu_id || '/' || year, qualification, year::VARCHAR, faculty_name]) AS slice_value
FROM judged_plan_rows LEFT JOIN stg_plan_description ON id = app_isu_id
WHERE year IN (2023, 2024) AND app_isu_id IS NOT NULL
