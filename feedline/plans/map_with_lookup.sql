-- Every landed row with its delay plus the line's adjustment, or NULL.
WITH v AS (
  SELECT id, line, CASE WHEN regexp_full_match(trim(delay_time, '''"'), '[0-9]+')
                        THEN TRY_CAST(trim(delay_time, '''"') AS BIGINT) END AS value
  FROM line_status_raw)
SELECT v.id, v.line, v.value + coalesce(d.adjust_minutes, 0) AS value
FROM v LEFT JOIN line_directory d ON v.line = d.line
