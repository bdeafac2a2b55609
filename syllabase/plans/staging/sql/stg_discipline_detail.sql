-- The syllabi of listed disciplines in the newest load.
SELECT id, @text(r.discipline_code) AS discipline_code, @text(r.title) AS title,
    @text(r.description) AS description,
    CASE WHEN json_type(r, '$.structural_unit') = 'OBJECT'
        THEN json_normalize(r -> 'structural_unit')::VARCHAR END AS structural_unit,
    json_normalize(to_json(@array(r.prerequisites)))::VARCHAR AS prerequisites,
    json_normalize(to_json(@array(r.discipline_sections)))::VARCHAR AS discipline_sections,
    json_normalize(to_json(@array(r.bibliographic_reference)))::VARCHAR AS bibliographic_reference,
    json_normalize(to_json(@array(r.outcomes)))::VARCHAR AS outcomes,
    json_normalize(to_json(@array(r.certification_evaluation_tools)))::VARCHAR
        AS certification_evaluation_tools,
    @text(r.expertise_status) AS expertise_status, @integer(r.structural_unit.id) AS unit_id,
    len(@array(r.discipline_sections))::INT AS section_count
FROM landed_records
WHERE feed = 'discipline_responses' AND id IN (SELECT id FROM listed_entries)
    AND load_date = (SELECT max(fetched_at)::DATE FROM discipline_responses)
QUALIFY turn = max(turn) OVER (PARTITION BY id)
