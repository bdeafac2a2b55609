-- The headline figures of the two shown intakes.
WITH taught AS (
    SELECT DISTINCT year, wp_id, wp_status
    FROM cdm_plans JOIN dds_discipline_plans ON up_id = app_isu_id
    JOIN cdm_disciplines USING (wp_id)
)
SELECT year, v.plan_rows, v.ratio AS verified_share, w.ratio AS wrong_workload_share,
    count(wp_id) AS disciplines,
    count(*) FILTER (wp_status = 'одобрено') / nullif(count(wp_id), 0) AS approved_share
FROM verified_plan_share v JOIN wrong_workload_share w USING (year) LEFT JOIN taught USING (year)
GROUP BY ALL
