-- Each paged load against its announced size.
WITH asked AS (
    SELECT feed, load_date, split_part(request_key, ':', 1) AS catalogue,
        max(@integer(doc.count)) FILTER (reason IS NULL) AS announced,
        count(DISTINCT request_key) AS pages_requested,
        count(DISTINCT request_key) FILTER (reason IS NULL) AS pages_answered
    FROM screened_responses WHERE feed LIKE '%pages' GROUP BY ALL
), received AS (
    SELECT feed, load_date, split_part(request_key, ':', 1) AS catalogue, id FROM landed_records
)
SELECT feed, load_date, catalogue, announced, pages_requested,
    pages_requested - pages_answered AS pages_lost, count(id) AS records,
    count(DISTINCT id) AS distinct_ids, announced - count(DISTINCT id) AS missing
FROM asked LEFT JOIN received USING (feed, load_date, catalogue)
GROUP BY feed, load_date, catalogue, announced, pages_requested, pages_answered
