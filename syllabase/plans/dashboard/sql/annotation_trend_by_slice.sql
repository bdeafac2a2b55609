-- The weekly share of annotated disciplines per slice value.
SELECT slice, slice_value, time_interval, total, hits AS annotated, hits / total AS share
FROM weekly_slice_trends WHERE trend = 'annotation'
