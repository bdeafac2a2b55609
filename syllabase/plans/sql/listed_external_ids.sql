-- Every external id of every plan record.
SELECT id AS plan_id, turn, unnest(fields).ap_isu_id AS external_id FROM delivered_plans
