-- The two plan figures per slice value.
WITH sliced AS (
    SELECT * FROM plan_slice_values
    UNION SELECT app_isu_id, verified, wrong, d.slice, d.slice_value
    FROM plan_slice_values JOIN dds_discipline_plans ON up_id = app_isu_id
    JOIN discipline_slice_values d USING (wp_id)
)
SELECT slice, slice_value, count(DISTINCT app_isu_id) AS plans,
    count(DISTINCT app_isu_id) FILTER (verified) AS verified_plans,
    count(DISTINCT app_isu_id) FILTER (wrong) AS wrong_plans,
    verified_plans / plans AS verified_share, wrong_plans / plans AS wrong_share
FROM sliced WHERE slice_value IS NOT NULL GROUP BY slice, slice_value
