-- Sync source rows with a strictly parsed report time.
SELECT CASE WHEN regexp_full_match("Timestamp", '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime("Timestamp", '%d/%m/%Y %H:%M') END AS "Timestamp", line, status, reason, delay_time, route FROM sync_source
