-- The mart of disciplines and their editors.
WITH people AS (
    SELECT id, first_name, last_name FROM current_editors
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY username, first_name, last_name, email, isu_number) = 1
)
SELECT wp_id, editor_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS editor_name
FROM dds_discipline_editors LEFT JOIN people ON id = editor_id
QUALIFY wp_id IS NULL OR editor_id IS NULL OR row_number() OVER (PARTITION BY wp_id, editor_id) = 1
