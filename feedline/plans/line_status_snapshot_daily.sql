-- State of every line at each full hour of the days that reports span.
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
hours AS (
  SELECT line, h
  FROM (SELECT DISTINCT line FROM states),
       (SELECT unnest(generate_series(date_trunc('day', min(t)), date_trunc('day', max(t)) + INTERVAL 23 HOUR,
                                      INTERVAL 1 HOUR)) AS h FROM states))
SELECT hours.line, CAST(h AS DATE) AS day, CAST(hour(h) AS INTEGER) AS hour, state, t AS as_of
FROM hours ASOF LEFT JOIN states ON hours.line = states.line AND hours.h >= states.t
