-- Every good answer about a plan's review state.
SELECT id, turn, response_id, fetched_at, load_date, @integer(r.ap_isu_id) AS ap_isu_id,
    @text(r.on_check) AS on_check, try_cast(@integer(r.laboriousness) AS INT) AS laboriousness,
    list_transform(@array(r.academic_plan_in_field_of_study), lambda e: {
        'year': try_cast(@integer(e.year) AS INT),
        'qualification': @text(e.qualification)}) AS fields
FROM landed_records WHERE feed = 'plan_responses'
