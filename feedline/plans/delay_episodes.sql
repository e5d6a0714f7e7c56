-- Maximal runs of consecutive report times in the Delay state.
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
runs AS (SELECT line, t, state,
                row_number() OVER (PARTITION BY line ORDER BY t)
                - row_number() OVER (PARTITION BY line, state ORDER BY t) AS grp
         FROM states)
SELECT line, min(t) AS start_t, max(t) AS end_t, count(*) AS times
FROM runs WHERE state = 'Delay' GROUP BY line, grp
