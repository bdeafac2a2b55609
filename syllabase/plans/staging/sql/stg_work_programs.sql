-- Every version of every plan.
SELECT id, version, to_json(fields)::VARCHAR AS academic_plan_in_field_of_study,
    to_json(entries)::VARCHAR AS wp_in_academic_plan, len(fields)::INT AS entry_count,
    len(entries)::INT AS discipline_count, fetched_at AS update_ts, fetched_at AS valid_from,
    is_current
FROM plan_versions
