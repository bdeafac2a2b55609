-- The newest staged entry of each discipline, where it differs from its latest log row.
WITH newest AS (
    SELECT id, left(discipline_code, 20) AS discipline_code, title, description,
        left(status, 20) AS status, fetched_at AS update_ts
    FROM listed_entries WHERE id IS NOT NULL AND turn IN (SELECT turn FROM plan_versions)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC, entry_place DESC) = 1
), logged AS (
    SELECT * FROM log_entries QUALIFY turn = max(turn) OVER (PARTITION BY id)
)
SELECT * FROM newest WHERE id IN (SELECT id FROM (
    SELECT id, discipline_code, title, description, status FROM newest
    EXCEPT SELECT id, discipline_code, title, description, status FROM logged))
