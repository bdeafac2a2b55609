-- The cumulative share of approved disciplines.
SELECT grain, time_interval, total AS total_count_disc, hits AS count_ac_status,
    hits / total AS ac_status_share
FROM cumulative_trends WHERE trend = 'approval' ORDER BY grain, time_interval
