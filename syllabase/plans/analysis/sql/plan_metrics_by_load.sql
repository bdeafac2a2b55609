-- The two plan figures after each load.
WITH states AS (
    SELECT * FROM (SELECT DISTINCT fetched_at::DATE AS day FROM plan_responses)
    JOIN delivered_details ON load_date <= day WHERE id IN (SELECT id FROM delivered_plans)
    QUALIFY turn = max(turn) OVER (PARTITION BY day, id)
)
SELECT day AS load_date, year, count(*) AS plan_rows,
    count(*) FILTER (on_check = 'verified') AS verified_rows,
    count(*) - count(*) FILTER (
        laboriousness = CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END
    ) AS wrong_rows,
    verified_rows / plan_rows AS verified_share, wrong_rows / plan_rows AS wrong_share
FROM (SELECT day, on_check, laboriousness, unnest(fields, recursive := true) FROM states)
GROUP BY day, year
