-- Landed rows whose report time is over a day older than one landed before them.
WITH timed AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(trim(timedetails, '''"'), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(timedetails, '''"'), '%d/%m/%Y %H:%M') END AS t FROM line_status_raw),
v AS (SELECT * FROM timed WHERE t IS NOT NULL),
p AS (SELECT id, t, max(t) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v)
SELECT id, t, CAST(date_diff('minute', t, prior) AS BIGINT) AS lag_minutes
FROM p WHERE prior - t > INTERVAL 24 HOUR
