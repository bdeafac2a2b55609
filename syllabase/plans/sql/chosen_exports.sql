-- The result elements of each listed external id's preferred file.
WITH chosen AS (
    SELECT DISTINCT external_id, CASE
        WHEN external_id || '_old.json' IN (SELECT file_name FROM plan_files)
        THEN external_id || '_old.json' ELSE external_id || '.json' END AS file_name
    FROM listed_external_ids
)
SELECT * FROM exported_plans JOIN chosen USING (file_name)
