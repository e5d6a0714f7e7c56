-- Distribution of last minus first predicted time, per station and line of the last prediction.
WITH elems AS (
  SELECT DISTINCT endpoint, poll_id, polled_at,
         unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                     WHEN json_type(body) = 'OBJECT' THEN [json_extract(body, '$')] END) AS r,
         generate_subscripts(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                     WHEN json_type(body) = 'OBJECT' THEN [json_extract(body, '$')] END, 1) AS pos
  FROM arrival_polls WHERE json_valid(body)),
records AS (
  SELECT endpoint, poll_id, polled_at, pos,
         CASE json_type(r, '$.id') WHEN 'VARCHAR' THEN json_extract_string(r, '$.id') END AS id,
         CASE json_type(r, '$.stationName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.stationName') END AS station,
         CASE json_type(r, '$.lineName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.lineName') END AS line,
         CASE json_type(r, '$.vehicleId') WHEN 'VARCHAR' THEN json_extract_string(r, '$.vehicleId') END AS vehicle,
         CASE WHEN json_type(r, '$.expectedArrival') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(r, '$.expectedArrival'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
              THEN TRY_CAST(json_extract_string(r, '$.expectedArrival') AS TIMESTAMPTZ) END AS expected
  FROM elems WHERE json_type(r) = 'OBJECT'),
held AS (SELECT * FROM records WHERE id IS NOT NULL AND expected IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY pos DESC) = 1),
ids AS (
  SELECT id, arg_max(row(station, line, epoch_us(expected)), (polled_at, poll_id)) AS l,
         arg_min(epoch_us(expected), (polled_at, poll_id)) AS f, count(*) AS polls
  FROM held GROUP BY id),
shifts AS (SELECT l[1] AS station, l[2] AS line, CASE WHEN polls > 1 THEN (l[3] - f) / 1e6 END AS shift FROM ids)
SELECT station, line, count(*), count(shift), quantile_disc(shift, 0.1), quantile_disc(shift, 0.5), quantile_disc(shift, 0.9), avg(abs(shift))
FROM shifts GROUP BY station, line
