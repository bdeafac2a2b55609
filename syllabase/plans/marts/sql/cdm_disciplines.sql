-- The discipline mart.
SELECT wp_id, discipline_code, wp_title, unit_id, unit_title, state_name AS wp_status
FROM dds_disciplines LEFT JOIN dds_units ON id = unit_id
QUALIFY wp_id IS NULL OR row_number() OVER (
    PARTITION BY wp_id ORDER BY unit_id, discipline_code, wp_title, state_name) = 1
