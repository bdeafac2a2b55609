-- The unusable responses.
SELECT feed, response_id, request_key, status_code, fetched_at, reason
FROM screened_responses WHERE reason IS NOT NULL
