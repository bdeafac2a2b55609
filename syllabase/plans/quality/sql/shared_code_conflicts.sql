-- The codes that several units list.
SELECT discipline_code, count(DISTINCT fak_id) AS units, count(DISTINCT wp_id) AS disciplines,
    count(*) AS listings, min(fak_id) AS first_unit_id,
    array_to_string(list_sort(list(DISTINCT fak_id)), ',') AS unit_ids
FROM current_unit_rows WHERE discipline_code IS NOT NULL GROUP BY discipline_code HAVING units > 1
