-- Each discipline with the least id that chains of shared codes reach.
WITH RECURSIVE held AS (
    SELECT DISTINCT id, nullif(discipline_code, '') AS code FROM discipline_log WHERE id IS NOT NULL
), reach (wp_id, other) AS (
    SELECT id, id FROM held
    UNION SELECT wp_id, b.id FROM reach JOIN held a ON a.id = other JOIN held b USING (code)
)
SELECT wp_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY wp_id
