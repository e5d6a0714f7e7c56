-- Landed rows with every status but exactly Good Service recoded to Delay.
SELECT id, timedetails, line,
       CASE WHEN status = 'Good Service' THEN status WHEN status IS NOT NULL THEN 'Delay' END AS status,
       reason, delay_time, route
FROM line_status_raw
