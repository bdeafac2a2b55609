-- Each discipline's last markup.
SELECT id, title, discipline_code, to_json(needs)::VARCHAR AS prerequisites,
    to_json(teaches)::VARCHAR AS outcomes, fetched_at
FROM current_markup
