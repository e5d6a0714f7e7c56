-- Each reported delay plus its line's adjustment minutes.
WITH v AS (
  SELECT id, line, CASE WHEN regexp_full_match(trim(delay_time, '''"'), '[0-9]+')
                        THEN TRY_CAST(trim(delay_time, '''"') AS BIGINT) END AS value
  FROM line_status_raw)
SELECT v.id, v.line, v.value + coalesce(d.adjust_minutes, 0) AS adjusted
FROM v LEFT JOIN line_directory d ON v.line = d.line
WHERE v.line IS NOT NULL AND v.value IS NOT NULL
