-- The current assessments per discipline and semester.
SELECT wp_id, semester, count(*) AS tools, count(*) FILTER (check_point) AS check_points,
    sum(min_score) AS min_total, sum(max_score) AS max_total,
    count(*) FILTER (min_score > max_score) AS inverted, max(deadline) AS last_deadline
FROM stg_evaluation_tools WHERE id IS NOT NULL GROUP BY ALL
