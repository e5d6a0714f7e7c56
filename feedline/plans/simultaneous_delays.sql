-- Minutes of each day at which exactly so many lines were delayed, counted minute by minute.
WITH reports AS (
  SELECT line, CASE WHEN regexp_full_match(trim(timedetails, '"'''), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                    THEN try_strptime(trim(timedetails, '"'''), '%d/%m/%Y %H:%M') END AS t,
         trim(status, '"''') <> 'Good Service' AS delayed
  FROM line_status_raw WHERE line IS NOT NULL AND status IS NOT NULL),
states AS (SELECT line, t, bool_or(delayed) AS delayed FROM reports WHERE t IS NOT NULL GROUP BY line, t),
spans AS (SELECT line, t, lead(t) OVER (PARTITION BY line ORDER BY t) AS until, delayed FROM states),
late AS (SELECT line, t, coalesce(until, (SELECT max(t) FROM states)) AS until FROM spans WHERE delayed),
minutes AS (SELECT unnest(generate_series((SELECT min(t) FROM states), (SELECT max(t) FROM states) - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m),
busy AS (SELECT unnest(generate_series(t, until - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m FROM late),
counted AS (SELECT m, count(*) AS n FROM busy GROUP BY m)
SELECT CAST(m AS DATE), coalesce(n, 0), count(*) FROM minutes LEFT JOIN counted USING (m) GROUP BY ALL
