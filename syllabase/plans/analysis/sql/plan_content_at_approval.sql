-- Each approval of a plan with the listing that held at the time.
WITH approvals AS (
    SELECT * FROM delivered_details QUALIFY on_check = 'verified'
        AND lag(on_check) OVER (PARTITION BY id ORDER BY turn) IS DISTINCT FROM 'verified'
), listings AS (
    SELECT p.id, turn, p.fetched_at, count(DISTINCT e.id) AS disciplines,
        count(DISTINCT e.id) FILTER (status = 'AC') AS approved_disciplines
    FROM delivered_plans p LEFT JOIN listed_entries e USING (turn) GROUP BY ALL
)
SELECT response_id, a.id AS plan_id, a.fetched_at AS approved_at, l.fetched_at AS listed_at,
    disciplines, approved_disciplines
FROM approvals a LEFT JOIN listings l ON l.id = a.id AND l.fetched_at <= a.fetched_at
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY l.turn DESC) = 1
