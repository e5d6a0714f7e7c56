-- Per endpoint and UTC day: polls, the longest silence between polls, and gaps over a minute.
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, endpoint, polled_at FROM arrival_polls),
g AS (SELECT endpoint, CAST(polled_at AS DATE) AS day,
             epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY endpoint ORDER BY polled_at, poll_id)) AS gap_us
      FROM p)
SELECT endpoint, day, count(*) AS polls, CAST(trunc(max(gap_us) / 1000000.0) AS BIGINT) AS max_gap_seconds,
       count(*) FILTER (WHERE gap_us > 60000000) AS long_gaps
FROM g GROUP BY ALL
