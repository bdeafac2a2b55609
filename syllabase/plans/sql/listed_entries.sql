-- Every discipline entry of every plan record.
SELECT id AS plan_id, turn, fetched_at, load_date, generate_subscripts(entries, 1) AS entry_place,
    unnest(entries, recursive := true)
FROM delivered_plans
