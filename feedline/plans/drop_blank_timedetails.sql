-- Landed rows whose time field is not NULL, empty or spaces only.
SELECT * FROM line_status_raw WHERE timedetails IS NOT NULL AND trim(timedetails, ' ') <> ''
