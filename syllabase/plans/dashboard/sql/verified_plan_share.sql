-- The share of approved plans per shown intake.
SELECT year, count(verified) AS plan_rows, count(*) FILTER (verified) AS verified_rows,
    verified_rows / nullif(plan_rows, 0) AS ratio
FROM (VALUES (2023), (2024)) AS shown (year) LEFT JOIN judged_plan_rows USING (year) GROUP BY year
