-- Each plan's last record.
SELECT * FROM delivered_plans QUALIFY turn = max(turn) OVER (PARTITION BY id)
