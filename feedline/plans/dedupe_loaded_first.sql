-- Curated rows collapsed to the earliest load of each report.
SELECT DISTINCT ON (timedetails, line, status, reason, delay_time, route) record_id, timedetails, line, status, reason, delay_time, route, ingestion_timestamp
FROM status_loaded ORDER BY timedetails, line, status, reason, delay_time, route, record_id
