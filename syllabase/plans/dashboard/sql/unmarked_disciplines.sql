-- The disciplines of the 2022 intake with an empty skill list.
SELECT id, discipline_code FROM dds_markup
WHERE 0 IN (prerequisites_cnt, outcomes_cnt) AND id IN (
    SELECT wp_id FROM dds_discipline_plans JOIN dds_plans ON app_isu_id = up_id WHERE year = 2022)
