-- Landed rows with a route.
SELECT * FROM line_status_raw WHERE route IS NOT NULL
