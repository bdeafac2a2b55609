-- Each editor with the least id that chains of shared disciplines reach.
WITH RECURSIVE edits AS (
    SELECT DISTINCT wp_id, editor_id AS id FROM dds_discipline_editors
    WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
), reach (editor_id, other) AS (
    SELECT id, id FROM edits
    UNION SELECT editor_id, b.id FROM reach JOIN edits a ON a.id = other JOIN edits b USING (wp_id)
)
SELECT editor_id, min(other) AS team_id, count(DISTINCT other) AS team_editors,
    count(DISTINCT wp_id) AS team_disciplines
FROM reach JOIN edits ON id = other GROUP BY editor_id
