-- How many records have each key with each JSON type.
WITH members AS (
    SELECT feed, load_date, unnest(json_keys(r)) AS payload_key, unnest(json_type(r, '$.*')) AS kind
    FROM landed_records
)
SELECT feed, load_date, payload_key,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS records
FROM members GROUP BY ALL
