-- Cleaned reports absent from the curated table, NULLs equal.
SELECT * FROM (SELECT DISTINCT timedetails, line,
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
   'CREATE EXTERNAL TABLE default.line_status_landing (') THEN 'junk' END) IS NULL) n
WHERE NOT EXISTS (SELECT 1 FROM status_loaded l WHERE n.timedetails IS NOT DISTINCT FROM l.timedetails AND n.line IS NOT DISTINCT FROM l.line AND n.status IS NOT DISTINCT FROM l.status AND n.reason IS NOT DISTINCT FROM l.reason AND n.delay_time IS NOT DISTINCT FROM l.delay_time AND n.route IS NOT DISTINCT FROM l.route)
