-- Every module with the disciplines and credits in and below it.
WITH RECURSIVE tree (file_name, position, path, m) AS (
    SELECT file_name, position, [generate_subscripts(blocks, 1)], unnest(blocks) FROM chosen_exports
    UNION ALL
    SELECT file_name, position, list_append(path, generate_subscripts(below, 1)), unnest(below)
    FROM (SELECT *, @array(m.modules) AS below FROM tree)
), own AS (
    SELECT *, @text(m.name) AS name, coalesce(len(@array(m.disciplines)), 0) AS size,
        coalesce(list_sum(list_transform(@array(m.disciplines), lambda d: @integer(d.credits))), 0)
            AS points
    FROM tree
)
SELECT file_name, position, array_to_string(a.path, '.') AS path, len(a.path)::INT AS depth,
    a.name AS module_name, sum(b.size)::BIGINT AS disciplines, a.points::BIGINT AS own_credits,
    sum(b.points)::BIGINT AS credits
FROM own a JOIN own b USING (file_name, position) WHERE b.path[1:len(a.path)] = a.path
GROUP BY file_name, position, a.path, a.name, a.points
