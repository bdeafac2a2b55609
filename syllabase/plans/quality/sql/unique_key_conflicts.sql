-- The keys that come in several variants.
WITH keyed (entity, key_value, form) AS (
    SELECT 'editor', id::VARCHAR, [username, first_name, last_name, email, isu_number]
    FROM current_editors
    UNION ALL SELECT 'discipline', wp_id::VARCHAR, [discipline_code, description, status]
    FROM current_entries
    UNION ALL SELECT 'direction', direction_code, [direction_id, direction_name]
    FROM stg_plan_description
)
SELECT entity, key_value, count(DISTINCT form) AS variants, count(*) AS occurrences
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING variants > 1
