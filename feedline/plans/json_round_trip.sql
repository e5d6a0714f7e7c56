-- The landed status table, unchanged.
SELECT * FROM line_status_raw
