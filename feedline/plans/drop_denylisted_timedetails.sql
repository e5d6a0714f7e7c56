-- Landed rows whose time field is not one of the junk values.
SELECT * FROM line_status_raw WHERE timedetails IS NOT NULL AND timedetails NOT IN ('timedetails', 'timedetails String', 'line String', 'status String', 'reason String',
   'delay_time String', 'route String', 'id int', 'ROW FORMAT DELIMITED', 'STORED AS TEXTFILE',
   'FIELD TERMINATED BY ', 'LINES TERMINATED BY ' || chr(10), 'LOCATION /landing/feed/line_status',
   'CREATE EXTERNAL TABLE default.line_status_landing (')
