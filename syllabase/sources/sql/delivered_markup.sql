-- Every good answer about a discipline's skills.
SELECT id, turn, request_key, fetched_at, load_date, @text(r.title) AS title,
    @integer(r.discipline_code) AS discipline_code,
    list_transform(@array(r.prerequisites),
        lambda e: {'id': @integer(e.id), 'name': @text(e.name)}) AS needs,
    list_transform(@array(r.outcomes),
        lambda e: {'id': @integer(e.id), 'name': @text(e.name)}) AS teaches
FROM landed_records WHERE feed = 'markup_responses'
