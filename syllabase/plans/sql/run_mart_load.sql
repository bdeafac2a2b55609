-- The size of each mart and of its id column.
SELECT 'cdm_plans' AS table_name, count(*) AS row_count,
    count(DISTINCT app_isu_id) AS distinct_ids, count(*) - count(app_isu_id) AS null_ids
FROM cdm_plans
UNION ALL SELECT 'cdm_disciplines', count(*), count(DISTINCT wp_id), count(*) - count(wp_id)
FROM cdm_disciplines
UNION ALL SELECT 'cdm_discipline_editors', count(*), count(DISTINCT wp_id), count(*) - count(wp_id)
FROM cdm_discipline_editors
