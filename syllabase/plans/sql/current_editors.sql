-- Every editor element of the current unit rows.
SELECT wp_id, unnest(editors, recursive := true) FROM current_unit_rows
