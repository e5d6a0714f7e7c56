-- When each arrival dropped out of its endpoint's answers.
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
answers AS (
  SELECT *, lead(polled_at) OVER (PARTITION BY endpoint ORDER BY polled_at, poll_id) AS gone_by
  FROM (SELECT DISTINCT endpoint, poll_id, polled_at FROM arrival_polls
        WHERE json_valid(body) AND json_type(body) IN ('ARRAY', 'OBJECT'))),
held AS (SELECT * FROM records WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY pos DESC) = 1),
seen AS (
  SELECT endpoint, id, arg_max(row(poll_id, station), (polled_at, poll_id)) AS l, max(polled_at) AS last_seen,
         arg_min(row(expected), (polled_at, poll_id)) AS f
  FROM held GROUP BY endpoint, id),
found AS (
  SELECT s.endpoint, s.id, s.l[2] AS station, s.last_seen, a.gone_by, s.f[1] AS first_expected
  FROM seen s JOIN answers a ON a.endpoint = s.endpoint AND a.poll_id = s.l[1])
SELECT endpoint, id, station, last_seen, gone_by, first_expected,
       CASE WHEN first_expected IS NULL OR gone_by IS NULL THEN NULL
            WHEN first_expected < last_seen THEN (epoch_us(first_expected) - epoch_us(last_seen)) / 1e6
            WHEN first_expected > gone_by THEN (epoch_us(first_expected) - epoch_us(gone_by)) / 1e6 ELSE 0 END
FROM found
