-- Delayed reports per line and the location their disruption notice names.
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
c AS (SELECT line, reason, strpos(reason, ' due to ') AS p FROM reports WHERE delayed),
c2 AS (SELECT line, substr(reason, p + 8) AS rest FROM c WHERE p > 0),
c3 AS (SELECT line, substr(rest, strpos(rest, ' at ') + 4) AS after FROM c2 WHERE strpos(rest, ' at ') > 0),
c4 AS (SELECT line, regexp_replace(split_part(after, ',', 1), '\.$', '') AS location FROM c3)
SELECT line, location, count(*) AS reports FROM c4 WHERE location <> '' GROUP BY ALL
