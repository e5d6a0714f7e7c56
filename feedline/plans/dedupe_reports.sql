-- One landed row per stored report: the lowest id.
SELECT min(id) AS id, timedetails, line, status, reason, delay_time, route FROM line_status_raw GROUP BY ALL
