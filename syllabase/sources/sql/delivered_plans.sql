-- Every record of the plan listing; `turn` is its place in delivery order.
SELECT id, turn, fetched_at, load_date,
    list_transform(@array(r.academic_plan_in_field_of_study),
        lambda e: {'ap_isu_id': @integer(e.ap_isu_id)}) AS fields,
    list_transform(@array(r.wp_in_academic_plan), lambda e: {
        'id': @integer(e.id), 'discipline_code': @text(e.discipline_code), 'title': @text(e.title),
        'description': @text(e.description), 'status': @text(e.status)}) AS entries
FROM landed_records WHERE feed = 'plan_pages'
