-- Landed rows joined to the line directory on the exact line name.
SELECT r.line, r.id, r.timedetails, r.status, r.reason, r.delay_time, r.route,
       d.line_name, d.mode, d.adjust_minutes, d.in_service
FROM line_status_raw r JOIN line_directory d ON r.line = d.line
