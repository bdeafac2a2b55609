-- The disciplines that are in only one of two successive versions of a plan.
WITH contents AS (
    SELECT DISTINCT id AS plan_id, version, unnest(entries).id AS wp_id FROM plan_versions
), carried AS (
    SELECT plan_id, version + 1 AS version, wp_id FROM contents
), moves AS (
    SELECT *, 'added' AS change FROM (FROM contents EXCEPT FROM carried)
    UNION ALL SELECT *, 'removed' FROM (FROM carried EXCEPT FROM contents)
)
SELECT m.*, fetched_at AS changed_at
FROM moves m JOIN plan_versions v ON v.id = plan_id AND v.version = m.version
WHERE m.version > 1 AND wp_id IS NOT NULL
