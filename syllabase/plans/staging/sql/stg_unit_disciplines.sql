-- The rows of every version of every unit's list.
SELECT u.fak_id, version, fak_title, wp_id, wp_list, valid_from, is_current
FROM delivered_unit_rows u
JOIN stream_unit_disciplines v ON v.fak_id = u.fak_id AND valid_from = fetched_at
WHERE wp_list IS NOT NULL
