-- Highest curated record id, 0 when empty.
SELECT CAST(coalesce(max(record_id), 0) AS BIGINT) AS max_record_id FROM status_loaded
