-- How many codes lack markup.
SELECT count(DISTINCT discipline_code) AS discipline_count FROM unmarked_disciplines
