-- What each load did to each versioned table.
WITH seen AS (
    SELECT DISTINCT CASE feed WHEN 'plan_pages' THEN 'stg_work_programs'
        WHEN 'practice_pages' THEN 'stg_practice' ELSE 'stg_online_courses' END AS table_name,
        load_date, id
    FROM landed_records WHERE feed LIKE '%pages'
    UNION SELECT 'stg_unit_disciplines', fetched_at::DATE, fak_id FROM unit_listings
), opened AS (
    SELECT 'stg_work_programs' AS table_name, valid_from FROM stg_work_programs
    UNION ALL SELECT 'stg_practice', valid_from FROM stg_practice
    UNION ALL SELECT 'stg_online_courses', valid_from FROM stg_online_courses
    UNION ALL SELECT 'stg_unit_disciplines', valid_from FROM stream_unit_disciplines
), firsts AS (
    SELECT table_name, id, min(load_date) AS first_date FROM seen GROUP BY ALL
)
SELECT table_name, load_date, keys_delivered,
    (SELECT count(*) FROM firsts f
        WHERE f.table_name = l.table_name AND first_date = load_date) AS keys_new,
    (SELECT count(*) FROM opened o
        WHERE o.table_name = l.table_name AND valid_from::DATE = load_date) AS versions_opened,
    (SELECT count(*) FROM firsts f
        WHERE f.table_name = l.table_name AND first_date <= load_date) AS keys_total
FROM (SELECT table_name, load_date, count(*) AS keys_delivered FROM seen GROUP BY ALL) l
