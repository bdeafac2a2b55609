-- The delivered values that are too long or no integers.
WITH people AS (
    SELECT unnest(editors, recursive := true) FROM delivered_unit_rows
), sized (field, width, value) AS (
    SELECT 'fak_title', 100, fak_title FROM unit_listings
    UNION ALL SELECT 'username', 50, username FROM people
    UNION ALL SELECT 'first_name', 50, first_name FROM people
    UNION ALL SELECT 'last_name', 50, last_name FROM people
    UNION ALL SELECT 'email', 50, email FROM people
    UNION ALL SELECT 'isu_number', 6, isu_number FROM people
    UNION ALL SELECT 'on_check', 20, on_check FROM delivered_details
    UNION ALL SELECT 'qualification', 20, unnest(fields).qualification FROM delivered_details
    UNION ALL SELECT 'institution', 100, institution.title FROM delivered_courses
    UNION ALL SELECT 'direction_code', 10, direction_code FROM exported_plans
    UNION ALL SELECT 'direction_name', 100, direction_name FROM exported_plans
    UNION ALL SELECT 'training_period', 5, training_period FROM exported_plans
), numbers (field, value) AS (
    SELECT 'direction_id', direction_id FROM exported_plans
    UNION ALL SELECT 'faculty_id', faculty_id FROM exported_plans
)
SELECT field, 'too_long' AS rule, value, count(*) AS occurrences
FROM sized WHERE length(value) > width GROUP BY ALL
UNION ALL SELECT field, 'not_integer', value, count(*)
FROM numbers WHERE value IS NOT NULL AND @number(value) IS NULL GROUP BY ALL
