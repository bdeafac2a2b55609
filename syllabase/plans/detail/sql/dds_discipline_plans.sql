-- The bridge between disciplines and external plan ids.
SELECT entries[place].id AS wp_id, unnest(fields).ap_isu_id AS up_id
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(entries), len(fields)))) AS place
    FROM current_plans)
