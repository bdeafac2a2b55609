-- Every version of every listed plan's review state.
WITH opening AS (
    SELECT *, (ap_isu_id, on_check, laboriousness, fields) AS content
    FROM delivered_details WHERE id IN (SELECT id FROM delivered_plans)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, (row_number() OVER w)::INT AS version, ap_isu_id, on_check, laboriousness,
    to_json(fields)::VARCHAR AS academic_plan_in_field_of_study, len(fields)::INT AS entry_count,
    fetched_at AS valid_from, lead(turn) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY id ORDER BY turn)
