-- The slice values that belong to each discipline.
SELECT wp_id, 'discipline_unit' AS slice, unit_id::VARCHAR AS slice_value FROM cdm_disciplines
UNION SELECT wp_id, 'editor', editor_id::VARCHAR FROM cdm_discipline_editors
