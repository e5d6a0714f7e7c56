-- Landed rows with quote runs removed from both ends of the quoted columns.
SELECT id, trim(timedetails, '''"') AS timedetails, line, trim(status, '''"') AS status,
         trim(reason, '''"') AS reason, trim(delay_time, '''"') AS delay_time, trim(route, '''"') AS route
  FROM line_status_raw
