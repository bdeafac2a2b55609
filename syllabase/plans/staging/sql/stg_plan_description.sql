-- The last description of each id in the chosen files, and every one without an id.
SELECT * EXCLUDE (blocks, external_id) FROM chosen_exports
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id ORDER BY external_id DESC, position DESC) = 1
