-- The weekly share of approved disciplines per slice value.
SELECT slice, slice_value, time_interval, total, hits AS approved, hits / total AS share
FROM weekly_slice_trends WHERE trend = 'approval'
