-- Predicted seconds between successive stations, each pair of ids as its latest poll has it.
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
held AS (SELECT * FROM records WHERE id IS NOT NULL AND station IS NOT NULL AND line IS NOT NULL AND vehicle IS NOT NULL AND expected IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY pos DESC) = 1),
hops AS (
  SELECT *, lead(id) OVER w AS to_id, lead(station) OVER w AS to_station, (epoch_us(lead(expected) OVER w) - epoch_us(expected)) / 1e6 AS seconds
  FROM held WINDOW w AS (PARTITION BY poll_id, line, vehicle ORDER BY expected, id)),
latest AS (SELECT * FROM hops WHERE to_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id, to_id ORDER BY polled_at DESC, poll_id DESC) = 1)
SELECT line, station, to_station, count(*), quantile_disc(seconds, 0.5), quantile_disc(seconds, 0.9)
FROM latest GROUP BY line, station, to_station
