-- The disciplines in each unit's latest delivery.
SELECT * FROM delivered_unit_rows
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY fak_id) AND wp_list IS NOT NULL
