-- Each load's plan rows whose external id and year no earlier load has offered.
WITH offered AS (
    SELECT ap_isu_id AS app_isu_id, on_check, laboriousness, unnest(fields, recursive := true),
        load_date
    FROM (SELECT * FROM delivered_details
        QUALIFY turn = max(turn) OVER (PARTITION BY id, load_date))
)
SELECT * FROM offered o WHERE NOT EXISTS (SELECT 1 FROM offered e
    WHERE e.app_isu_id = o.app_isu_id AND e.year = o.year AND e.load_date < o.load_date)
