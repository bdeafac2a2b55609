-- Every record of the online course listing.
SELECT id, turn, fetched_at, @text(r.title) AS title,
    CASE WHEN json_type(r, '$.institution') = 'OBJECT'
        THEN {'title': @text(r.institution.title)} END AS institution,
    list_transform(@array(r.topic_with_online_course), lambda e: {'discipline_section':
        CASE WHEN json_type(e, '$.discipline_section') = 'OBJECT' THEN {'work_program':
            CASE WHEN json_type(e, '$.discipline_section.work_program') = 'OBJECT' THEN
                {'discipline_code': @text(e.discipline_section.work_program.discipline_code)}
            END}
        END}) AS topics
FROM landed_records WHERE feed = 'course_pages'
