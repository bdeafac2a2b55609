-- Each assessment's last record, and every record without an id.
SELECT * FROM (SELECT DISTINCT * FROM assessment_records)
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
