-- The plan records that differ from their plan's record before, numbered.
WITH opening AS (
    SELECT * FROM delivered_plans
    QUALIFY (fields, entries)
        IS DISTINCT FROM lag((fields, entries)) OVER (PARTITION BY id ORDER BY turn)
)
SELECT *, (row_number() OVER w)::INT AS version, lead(turn) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY id ORDER BY turn)
