-- Every result element of every readable plan file, whatever its name.
WITH lists AS (
    SELECT file_name, @array(doc.result) AS items
    FROM (SELECT *, @json(body) AS doc FROM plan_files)
), elements AS (
    SELECT file_name, generate_subscripts(items, 1)::INT AS position, unnest(items) AS e FROM lists
)
SELECT file_name, position, @integer(e.id) AS id, @text(e.plan_type) AS plan_type,
    @text(e.direction_id) AS direction_id, @text(e.ns_id) AS ns_id,
    @text(e.direction_code) AS direction_code, @text(e.direction_name) AS direction_name,
    @text(e.edu_program_id) AS edu_program_id, @text(e.edu_program_name) AS edu_program_name,
    @text(e.faculty_id) AS faculty_id, @text(e.faculty_name) AS faculty_name,
    @text(e.training_period) AS training_period, @text(e.university_partner) AS university_partner,
    @text(e.up_country) AS up_country, @text(e.lang) AS lang,
    CASE WHEN json_type(e, '$.military_department') = 'BOOLEAN'
        THEN (e ->> 'military_department') = 'true' END AS military_department,
    @text(e.total_intensity) AS total_intensity, @text(e.ognp_id) AS ognp_id,
    @text(e.ognp_name) AS ognp_name, @text(e.selection_year) AS selection_year,
    @array(e.disciplines_blocks) AS blocks
FROM elements
