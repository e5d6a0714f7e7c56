-- Landed rows whose time field does not contain its own column name.
SELECT * FROM line_status_raw WHERE NOT contains(lower(timedetails), 'timedetails')
