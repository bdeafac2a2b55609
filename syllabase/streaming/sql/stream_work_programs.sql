-- The plan history once everything has arrived.
SELECT id, version, entry_count, discipline_count, valid_from, is_current FROM stg_work_programs
