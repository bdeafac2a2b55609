-- The markup that loads take when each accepts only codes above those of all earlier loads.
WITH offered AS (
    SELECT * FROM delivered_markup
    WHERE discipline_code IS NOT NULL
        AND request_key IN (SELECT discipline_code FROM listed_entries)
), marked AS (
    SELECT *, (SELECT max(e.discipline_code) FROM offered e WHERE e.load_date < o.load_date) AS mark
    FROM offered o
)
SELECT id, discipline_code, title, len(needs)::INT AS prerequisites_cnt,
    len(teaches)::INT AS outcomes_cnt, load_date, mark
FROM marked WHERE mark IS NULL OR discipline_code > mark
QUALIFY turn = max(turn) OVER (PARTITION BY id)
