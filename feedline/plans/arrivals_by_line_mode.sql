-- Distinct predicted arrivals per mode and line of the directory.
WITH elems AS (
  SELECT poll_id, polled_at,
         unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                     WHEN json_type(body) = 'OBJECT' THEN [json_extract(body, '$')] END) AS r
  FROM arrival_polls WHERE json_valid(body)),
records AS (
  SELECT poll_id, polled_at,
         CASE json_type(r, '$.id') WHEN 'VARCHAR' THEN json_extract_string(r, '$.id') END AS "id",
         CASE json_type(r, '$.stationName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.stationName') END AS "stationName",
         CASE json_type(r, '$.lineName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.lineName') END AS "lineName",
         CASE json_type(r, '$.towards') WHEN 'VARCHAR' THEN json_extract_string(r, '$.towards') END AS "towards",
         CASE json_type(r, '$.expectedArrival') WHEN 'VARCHAR' THEN json_extract_string(r, '$.expectedArrival') END AS "expectedArrival",
         CASE json_type(r, '$.vehicleId') WHEN 'VARCHAR' THEN json_extract_string(r, '$.vehicleId') END AS "vehicleId",
         CASE json_type(r, '$.platformName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.platformName') END AS "platformName",
         CASE json_type(r, '$.direction') WHEN 'VARCHAR' THEN json_extract_string(r, '$.direction') END AS "direction",
         CASE json_type(r, '$.destinationName') WHEN 'VARCHAR' THEN json_extract_string(r, '$.destinationName') END AS "destinationName",
         CASE json_type(r, '$.timestamp') WHEN 'VARCHAR' THEN json_extract_string(r, '$.timestamp') END AS "timestamp",
         CASE WHEN json_type(r, '$.timeToStation') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.timeToStation') AS BIGINT) END AS "timeToStation",
         CASE json_type(r, '$.currentLocation') WHEN 'VARCHAR' THEN json_extract_string(r, '$.currentLocation') END AS "currentLocation",
         CASE json_type(r, '$.timeToLive') WHEN 'VARCHAR' THEN json_extract_string(r, '$.timeToLive') END AS "timeToLive"
  FROM elems WHERE json_type(r) = 'OBJECT')
SELECT d.mode, d.line, count(DISTINCT r.id) AS predictions
FROM (SELECT DISTINCT id, "lineName" FROM records WHERE id IS NOT NULL) r
JOIN line_directory d ON r."lineName" = d.line
GROUP BY ALL
