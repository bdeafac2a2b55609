-- The plan mart.
SELECT * EXCLUDE (update_ts) FROM dds_plans
