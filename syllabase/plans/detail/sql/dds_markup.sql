-- Each discipline's markup with the lengths of its two lists.
SELECT * EXCLUDE (fetched_at), json_array_length(prerequisites)::INT AS prerequisites_cnt,
    json_array_length(outcomes)::INT AS outcomes_cnt
FROM stg_markup
