-- Rejected landed rows with the first rule they failed.
SELECT id, raw_timedetails AS timedetails, raw_route AS route, rule
FROM (
  SELECT id, raw_timedetails, raw_route,
         CASE WHEN route IS NULL THEN 'null_route'
              WHEN timedetails IS NULL THEN 'null_time'
              WHEN trim(timedetails, ' ') = '' THEN 'blank_time'
              WHEN contains(lower(timedetails), 'timedetails') THEN 'header'
              WHEN timedetails IN ('timedetails', 'timedetails String', 'line String', 'status String', 'reason String',
   'delay_time String', 'route String', 'id int', 'ROW FORMAT DELIMITED', 'STORED AS TEXTFILE',
   'FIELD TERMINATED BY ', 'LINES TERMINATED BY ' || chr(10), 'LOCATION /landing/feed/line_status',
   'CREATE EXTERNAL TABLE default.line_status_landing (') THEN 'junk' END AS rule
  FROM (SELECT id, timedetails AS raw_timedetails, route AS raw_route,
               trim(timedetails, '''"') AS timedetails, trim(route, '''"') AS route
        FROM line_status_raw) s
) r
WHERE rule IS NOT NULL
