-- Rows where a line goes from good service (or nothing) to a delay, in id order.
WITH r AS (SELECT DISTINCT ON (id) id, line, trim(status, '''"') AS status FROM line_status_raw
           WHERE line IS NOT NULL AND status IS NOT NULL ORDER BY id),
l AS (SELECT *, status <> 'Good Service' AS delayed,
             coalesce(lag(status <> 'Good Service') OVER (PARTITION BY line ORDER BY id), false) AS prev
      FROM r)
SELECT id, line, status FROM l WHERE delayed AND NOT prev
