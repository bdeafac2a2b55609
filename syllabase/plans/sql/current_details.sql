-- The last review state of each listed plan.
SELECT * FROM delivered_details WHERE id IN (SELECT id FROM delivered_plans)
QUALIFY turn = max(turn) OVER (PARTITION BY id)
