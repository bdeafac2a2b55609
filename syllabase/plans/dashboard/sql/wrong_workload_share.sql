-- The share of plans with wrong credits per shown intake.
SELECT year, count(wrong) AS plan_rows, count(*) FILTER (wrong) AS wrong_rows,
    wrong_rows / nullif(plan_rows, 0) AS ratio
FROM (VALUES (2023), (2024)) AS shown (year) LEFT JOIN judged_plan_rows USING (year) GROUP BY year
