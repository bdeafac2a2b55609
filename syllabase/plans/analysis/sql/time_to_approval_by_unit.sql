-- The time from first appearance to first approval, per unit.
WITH waits AS (
    SELECT id AS wp_id,
        (epoch_us(min(update_ts) FILTER (approved)) - epoch_us(min(update_ts))) / 1000000 / 86400
            AS wait
    FROM log_entries GROUP BY id
)
SELECT fak_id AS unit_id, count(*) AS disciplines, count(wait) AS ever_approved,
    (quantile_disc(wait, 0.5) - quantile_disc(-wait, 0.5)) / 2 AS median_days, max(wait) AS max_days
FROM (SELECT DISTINCT fak_id, wp_id FROM current_unit_rows) JOIN waits USING (wp_id) GROUP BY fak_id
