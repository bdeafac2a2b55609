-- Each discipline's closing state in the loads in which it changed.
WITH closing AS (
    SELECT id, load_date, left(discipline_code, 20) AS discipline_code, title, description,
        left(status, 20) AS status, fetched_at AS update_ts
    FROM listed_entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_date ORDER BY turn DESC, entry_place DESC) = 1
)
SELECT * FROM closing
QUALIFY [discipline_code, title, description, status] IS DISTINCT FROM
    lag([discipline_code, title, description, status]) OVER (PARTITION BY id ORDER BY load_date)
