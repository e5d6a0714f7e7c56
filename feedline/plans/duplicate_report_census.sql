-- Stored report tuples landed more than once.
SELECT timedetails, line, status, reason, delay_time, route, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM line_status_raw GROUP BY ALL HAVING count(*) > 1
