-- Both weekly trends per slice value.
WITH sliced AS (
    SELECT * FROM discipline_slice_values
    UNION SELECT wp_id, slice, slice_value
    FROM plan_slice_values JOIN dds_discipline_plans ON up_id = app_isu_id
), weekly AS (
    SELECT trend, slice, slice_value, strftime(update_ts, '%G-%V') AS time_interval,
        count(*) AS arrived, count(*) FILTER (hit) AS hit
    FROM sliced JOIN latest_hits USING (wp_id) WHERE slice_value IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(arrived) OVER w)::BIGINT AS total, (sum(hit) OVER w)::BIGINT AS hits
FROM weekly WINDOW w AS (PARTITION BY trend, slice, slice_value ORDER BY time_interval)
