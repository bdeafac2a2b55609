-- Each discipline's last markup among the answers for listed codes.
SELECT * FROM delivered_markup
WHERE request_key IN (SELECT discipline_code FROM listed_entries)
QUALIFY turn = max(turn) OVER (PARTITION BY id)
