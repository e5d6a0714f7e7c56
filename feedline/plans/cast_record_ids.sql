-- Landing ids as text and delay text as 32-bit integers.
SELECT id, CAST(id AS VARCHAR) AS id_text,
       CASE WHEN regexp_full_match(trim(delay_time, '''"'), '[+-]?[0-9]+')
            THEN CAST(trim(delay_time, '''"') AS INTEGER) END AS delay
FROM line_status_raw
