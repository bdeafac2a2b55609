-- The topics of each course's last record.
SELECT id, title, institution.title AS institution,
    unnest(topics).discipline_section.work_program.discipline_code AS code
FROM (SELECT * FROM delivered_courses QUALIFY turn = max(turn) OVER (PARTITION BY id))
