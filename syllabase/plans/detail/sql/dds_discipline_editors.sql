-- The bridge between disciplines and editors.
SELECT wp_id, id AS editor_id FROM current_editors
