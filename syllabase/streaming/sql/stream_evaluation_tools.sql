-- The assessments once everything has arrived.
SELECT * FROM stg_evaluation_tools
