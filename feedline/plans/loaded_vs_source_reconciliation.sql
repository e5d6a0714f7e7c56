-- Per line, cleaned landed reports against the curated table's distinct content.
WITH src AS (SELECT DISTINCT timedetails, line,
         CASE WHEN status = 'Good Service' THEN status WHEN status IS NOT NULL THEN 'Delay' END AS status,
         reason, delay_time, route
  FROM (SELECT id, trim(timedetails, '''"') AS timedetails, line, trim(status, '''"') AS status,
         trim(reason, '''"') AS reason, trim(delay_time, '''"') AS delay_time, trim(route, '''"') AS route
  FROM line_status_raw) s
  WHERE (CASE WHEN route IS NULL THEN 'null_route'
              WHEN timedetails IS NULL THEN 'null_time'
              WHEN trim(timedetails, ' ') = '' THEN 'blank_time'
              WHEN contains(lower(timedetails), 'timedetails') THEN 'header'
              WHEN timedetails IN ('timedetails', 'timedetails String', 'line String', 'status String', 'reason String',
   'delay_time String', 'route String', 'id int', 'ROW FORMAT DELIMITED', 'STORED AS TEXTFILE',
   'FIELD TERMINATED BY ', 'LINES TERMINATED BY ' || chr(10), 'LOCATION /landing/feed/line_status',
   'CREATE EXTERNAL TABLE default.line_status_landing (') THEN 'junk' END) IS NULL),
ld AS (SELECT DISTINCT timedetails, line, status, reason, delay_time, route FROM status_loaded),
tagged AS (
  SELECT timedetails, line, status, reason, delay_time, route, max(s) AS s, max(l) AS l FROM (
    SELECT timedetails, line, status, reason, delay_time, route, 1 AS s, 0 AS l FROM src UNION ALL SELECT timedetails, line, status, reason, delay_time, route, 0 AS s, 1 AS l FROM ld) u
  GROUP BY ALL)
SELECT line, sum(s) AS source, sum(l) AS loaded, sum(s * l) AS both,
       sum(s) - sum(s * l) AS only_source, sum(l) - sum(s * l) AS only_loaded
FROM tagged GROUP BY line
