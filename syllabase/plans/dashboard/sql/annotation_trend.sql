-- The cumulative share of annotated disciplines.
SELECT grain, time_interval, total AS total_count_annotations, hits AS count_completed_annotations,
    hits / total AS annotation_share
FROM cumulative_trends WHERE trend = 'annotation' ORDER BY grain, time_interval
