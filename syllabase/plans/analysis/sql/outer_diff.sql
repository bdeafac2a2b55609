-- What each assessment load changed against the one before.
WITH loads AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number
    FROM (SELECT DISTINCT fetched_at::DATE AS day FROM assessment_records)
), snapshots AS (
    SELECT * FROM assessment_records JOIN loads ON day = fetched_at::DATE WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY fetched_at DESC, record_id DESC) = 1
), compared AS (
    SELECT coalesce(b.number, a.number + 1) AS number, coalesce(a.id, b.id) AS id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'dropped'
            ELSE 'changed' END AS change,
        CASE WHEN a.id = b.id THEN concat_ws(',',
            if(a.tool_type IS DISTINCT FROM b.tool_type, 'tool_type', NULL),
            if(a.tool_name IS DISTINCT FROM b.tool_name, 'tool_name', NULL),
            if(a.description IS DISTINCT FROM b.description, 'description', NULL),
            if(a.check_point IS DISTINCT FROM b.check_point, 'check_point', NULL),
            if(a.deadline IS DISTINCT FROM b.deadline, 'deadline', NULL),
            if(a.semester IS DISTINCT FROM b.semester, 'semester', NULL),
            if(a.min_score IS DISTINCT FROM b.min_score, 'min_score', NULL),
            if(a.max_score IS DISTINCT FROM b.max_score, 'max_score', NULL),
            if(a.descipline_sections IS DISTINCT FROM b.descipline_sections,
                'descipline_sections', NULL),
            if(a.evaluation_criteria IS DISTINCT FROM b.evaluation_criteria,
                'evaluation_criteria', NULL),
            if(a.wp_id IS DISTINCT FROM b.wp_id, 'wp_id', NULL)) END AS changed_columns
    FROM snapshots a FULL JOIN snapshots b ON b.id = a.id AND b.number = a.number + 1
)
SELECT day AS load_date, id, change, changed_columns FROM compared JOIN loads USING (number)
WHERE number > 1 AND changed_columns IS DISTINCT FROM ''
