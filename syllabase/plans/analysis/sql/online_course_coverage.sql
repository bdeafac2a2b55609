-- What relies on each institution's courses.
SELECT institution, count(DISTINCT id) AS courses,
    count(DISTINCT id) FILTER (plan_id IS NOT NULL) AS matched_courses,
    count(DISTINCT wp_id) AS disciplines, count(DISTINCT plan_id) AS plans
FROM (SELECT *, regexp_extract(code, '[0-9]+') AS digits FROM current_topics)
LEFT JOIN current_entries ON @number(discipline_code) = @number(digits) GROUP BY institution
