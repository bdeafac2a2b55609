-- The size of each detail table after a single run.
SELECT 'dds_directions' AS table_name, count(*) AS row_count FROM dds_directions
UNION ALL SELECT 'dds_levels', count(*) FROM dds_levels
UNION ALL SELECT 'dds_editors', count(DISTINCT id) FROM current_editors
UNION ALL SELECT 'dds_states', count(*) FROM dds_states
UNION ALL SELECT 'dds_units', count(*) FROM dds_units
UNION ALL SELECT 'dds_plans', count(*) FROM dds_plans
UNION ALL SELECT 'dds_disciplines', count(*) FROM dds_disciplines
UNION ALL SELECT 'dds_discipline_editors', count(*) FROM dds_discipline_editors
UNION ALL SELECT 'dds_discipline_plans', count(*) FROM dds_discipline_plans
UNION ALL SELECT 'dds_markup', count(*) FROM dds_markup
UNION ALL SELECT 'dds_online_courses', count(*) FROM dds_online_courses
