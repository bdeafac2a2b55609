-- Each plan's credits in the review feed against those in its export.
WITH files AS (
    SELECT id, @number(total_intensity) AS file_credits
    FROM stg_plan_description WHERE id IS NOT NULL
)
SELECT d.id AS plan_id, coalesce(ap_isu_id, f.id) AS external_id, laboriousness, file_credits,
    laboriousness - file_credits AS difference,
    CASE WHEN f.id IS NULL THEN 'no_file' WHEN d.id IS NULL THEN 'no_detail'
        WHEN laboriousness = file_credits THEN 'equal'
        WHEN laboriousness <> file_credits THEN 'different' ELSE 'unknown' END AS outcome
FROM current_details d FULL JOIN files f ON f.id = ap_isu_id
