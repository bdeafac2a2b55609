-- The codes that lack markup, except those of approved disciplines.
SELECT DISTINCT discipline_code FROM unmarked_disciplines
WHERE id NOT IN (SELECT wp_id FROM current_entries WHERE status = 'AC')
