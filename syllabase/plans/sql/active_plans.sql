-- The plans whose cohort is still studying.
SELECT DISTINCT plan_id FROM listed_external_ids WHERE external_id IN (
    SELECT id FROM stg_plan_description
    WHERE selection_year > CASE training_period WHEN '2' THEN '2020' WHEN '4' THEN '2018' END)
