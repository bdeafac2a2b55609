-- The discipline entries of the current plans.
SELECT plan_id, id AS wp_id, discipline_code, title, description, status
FROM listed_entries WHERE turn IN (SELECT turn FROM current_plans)
