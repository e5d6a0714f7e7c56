-- Each landed row with the lowest id of its report in the curated table.
WITH cleaned AS (
  SELECT id, trim(timedetails, '"''') AS t, line, trim(status, '"''') AS s, trim(reason, '"''') AS r,
         trim(delay_time, '"''') AS d, trim(route, '"''') AS o
  FROM line_status_raw),
ids AS (SELECT timedetails, line, status, reason, delay_time, route, min(record_id) AS loaded FROM status_loaded GROUP BY ALL)
SELECT c.id, coalesce(i.loaded, 0)
FROM cleaned c LEFT JOIN ids i
  ON c.t IS NOT DISTINCT FROM i.timedetails AND c.line IS NOT DISTINCT FROM i.line AND c.r IS NOT DISTINCT FROM i.reason
 AND CASE WHEN c.s <> 'Good Service' THEN 'Delay' ELSE c.s END IS NOT DISTINCT FROM i.status
 AND c.d IS NOT DISTINCT FROM i.delay_time AND c.o IS NOT DISTINCT FROM i.route
