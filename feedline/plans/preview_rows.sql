-- First 20 curated rows in a repeatable order.
SELECT * FROM status_loaded
ORDER BY record_id NULLS FIRST, timedetails NULLS FIRST, line NULLS FIRST, status NULLS FIRST, reason NULLS FIRST, delay_time NULLS FIRST, route NULLS FIRST, ingestion_timestamp NULLS FIRST
LIMIT 20
