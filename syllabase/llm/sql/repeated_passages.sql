-- The words that each document loses to 35-word windows that occur twice, and a digest of the rest.
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), passages AS (
    SELECT doc, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), covered AS (
    SELECT DISTINCT doc, unnest(range(place, place + 35)) AS place
    FROM (SELECT doc, place FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc)
