-- The five lines with the largest share of report times in Delay.
WITH r AS (
  SELECT DISTINCT timedetails, line, status, reason, delay_time, route, CASE WHEN regexp_full_match(timedetails, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(timedetails, '%d/%m/%Y %H:%M') END AS t
  FROM (SELECT id, trim(timedetails, '''"') AS timedetails, line, trim(status, '''"') AS status,
         trim(reason, '''"') AS reason, trim(delay_time, '''"') AS delay_time, trim(route, '''"') AS route
  FROM line_status_raw) s),
reports AS (
  SELECT *, status <> 'Good Service' AS delayed FROM r
  WHERE t IS NOT NULL AND line IS NOT NULL AND status IS NOT NULL),
states AS (
  SELECT line, t, count(*) AS reports, CASE WHEN bool_or(delayed) THEN 'Delay' ELSE 'Good Service' END AS state
  FROM reports GROUP BY line, t),
per_line AS (SELECT line, count(*) AS times, avg(CASE WHEN state = 'Delay' THEN 1.0 ELSE 0.0 END) AS delayed_share
             FROM states GROUP BY line)
SELECT CAST(row_number() OVER (ORDER BY delayed_share DESC, times DESC, line) AS INTEGER) AS rank, line, times, delayed_share
FROM per_line ORDER BY rank LIMIT 5
