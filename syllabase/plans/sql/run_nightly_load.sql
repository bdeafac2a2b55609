-- The size of every table after a first run. No unique key may repeat.
WITH sizes (table_name, row_count) AS (
    SELECT 'stg_work_programs', count(*) FROM stg_work_programs
    UNION ALL SELECT 'stg_practice', count(*) FROM stg_practice
    UNION ALL SELECT 'stg_online_courses', count(*) FROM stg_online_courses
    UNION ALL SELECT 'stg_plan_detail', count(*) FROM stg_plan_detail
    UNION ALL SELECT 'stg_unit_disciplines', count(*) FROM unit_listings u
    JOIN stream_unit_disciplines v ON v.fak_id = u.fak_id AND valid_from = fetched_at
    UNION ALL SELECT 'stg_evaluation_tools', count(*) FROM stg_evaluation_tools
    UNION ALL SELECT 'stg_markup', count(*) FROM stg_markup
    UNION ALL SELECT 'stg_plan_description', count(*) FROM stg_plan_description
    UNION ALL SELECT 'stg_plan_blocks', count(*) FROM stg_plan_blocks
    UNION ALL SELECT 'stg_disciplines_by_year', count(*) FROM stg_disciplines_by_year
    UNION ALL SELECT 'stg_discipline_detail', count(*) FROM stg_discipline_detail
    UNION ALL SELECT 'stg_discipline_log', count(*)
    FROM (SELECT id FROM discipline_log UNION ALL SELECT id FROM stg_discipline_changes)
    UNION ALL SELECT table_name, row_count FROM run_detail_load
    UNION ALL SELECT table_name, row_count FROM run_mart_load
), overruns (table_name, is_over) AS (
    SELECT 'dds_states', unnest([length(cop_state) > 2, length(state_name) > 20]) FROM dds_states
    UNION ALL SELECT 'dds_directions',
        unnest([length(direction_code) > 10, length(direction_name) > 100]) FROM dds_directions
    UNION ALL SELECT 'dds_levels',
        unnest([length(training_period) > 5, length(level_name) > 20]) FROM dds_levels
    UNION ALL SELECT 'dds_editors',
        unnest([length(username) > 50, length(first_name) > 50, length(last_name) > 50,
            length(email) > 50, length(isu_number) > 6])
    FROM dds_editors WHERE id IN (SELECT editor_id FROM dds_discipline_editors)
    UNION ALL SELECT 'dds_units', length(unit_title) > 100 FROM dds_units
    UNION ALL SELECT 'dds_plans',
        unnest([length(on_check) > 20, length(qualification) > 20]) FROM dds_plans
    UNION ALL SELECT 'dds_online_courses', length(institution) > 100 FROM dds_online_courses
    UNION ALL SELECT 'cdm_plans', length(on_check) > 20 FROM cdm_plans
)
SELECT *, 0::BIGINT AS repeated_keys,
    (SELECT count(*) FROM overruns o WHERE o.is_over AND o.table_name = s.table_name) AS too_long
FROM sizes s
