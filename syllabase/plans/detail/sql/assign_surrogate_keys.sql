-- Each listed code, numbered in the order of its first load.
SELECT discipline_code,
    row_number() OVER (ORDER BY min(fetched_at)::DATE, discipline_code) AS code_key,
    min(fetched_at)::DATE AS first_load
FROM delivered_unit_rows WHERE discipline_code IS NOT NULL GROUP BY discipline_code
