-- Each intake's disciplines against those of the programme's intake before.
WITH intakes AS (
    SELECT edu_program_id, @number(selection_year) AS intake,
        coalesce(list(DISTINCT wp_id) FILTER (wp_id IS NOT NULL), []) AS taught
    FROM stg_plan_description LEFT JOIN dds_discipline_plans ON up_id = id
    WHERE edu_program_id IS NOT NULL AND intake IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(intake) OVER w AS previous_year, lag(taught) OVER w AS earlier
    FROM intakes WINDOW w AS (PARTITION BY edu_program_id ORDER BY intake)
)
SELECT edu_program_id, intake AS selection_year, previous_year,
    len(list_intersect(taught, earlier)) AS kept, len(taught) - kept AS added,
    len(earlier) - kept AS dropped
FROM steps WHERE previous_year IS NOT NULL
