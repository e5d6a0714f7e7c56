-- Sync source rows with exact N/A and NaN replaced by NULL.
SELECT CASE WHEN "Timestamp" IN ('N/A', 'NaN') THEN NULL ELSE "Timestamp" END AS "Timestamp",
       
         CASE WHEN line IN ('N/A', 'NaN') THEN NULL ELSE line END AS line,
         CASE WHEN status IN ('N/A', 'NaN') THEN NULL ELSE status END AS status,
         CASE WHEN reason IN ('N/A', 'NaN') THEN NULL ELSE reason END AS reason,
         CASE WHEN delay_time IN ('N/A', 'NaN') THEN NULL ELSE delay_time END AS delay_time,
         CASE WHEN route IN ('N/A', 'NaN') THEN NULL ELSE route END AS route
  FROM sync_source
