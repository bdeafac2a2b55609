-- Every record with an id of every good response, as the JSON value `r`.
WITH lists AS (
    SELECT *, CASE WHEN feed LIKE '%pages' THEN @array(doc.results) ELSE [doc] END AS items
    FROM screened_responses WHERE reason IS NULL
), elements AS (
    SELECT feed, response_id, request_key, fetched_at, load_date,
        unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT *, @integer(r.id) AS id,
    row_number() OVER (ORDER BY fetched_at, response_id, place) AS turn
FROM elements WHERE @integer(r.id) IS NOT NULL
