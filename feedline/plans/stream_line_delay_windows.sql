-- Distinct and delayed reports per line and hourly window of report time.
WITH r AS (
  SELECT DISTINCT timedetails, line, status, reason, delay_time, route,
         CASE WHEN regexp_full_match(timedetails, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(timedetails, '%d/%m/%Y %H:%M') END AS t
  FROM (SELECT id, trim(timedetails, '''"') AS timedetails, line, trim(status, '''"') AS status,
         trim(reason, '''"') AS reason, trim(delay_time, '''"') AS delay_time, trim(route, '''"') AS route
  FROM line_status_raw) s)
SELECT line, date_trunc('hour', t) AS window_start, count(*) AS reports,
       count(*) FILTER (WHERE status <> 'Good Service') AS delayed
FROM r WHERE t IS NOT NULL AND line IS NOT NULL AND status IS NOT NULL GROUP BY ALL
