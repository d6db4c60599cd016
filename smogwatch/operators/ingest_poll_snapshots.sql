-- One wide reading per poll with entries; per column the last usable entry in list order.
WITH catalog AS (
WITH r AS (SELECT unnest(results) AS r FROM location_payloads),
s AS (SELECT r.id AS station_id, unnest(r.sensors) AS s FROM r),
flat AS (
  SELECT s.id AS sensor_id, station_id, s.parameter.name AS parameter, s.parameter.units AS units
  FROM s WHERE s.id IS NOT NULL
), one AS (
  SELECT sensor_id, min({'station_id': station_id, 'parameter': parameter, 'units': units}) AS x FROM flat GROUP BY 1
)
SELECT sensor_id, x.station_id AS station_id, x.parameter AS parameter, x.units AS units,
  CASE x.parameter WHEN 'pm1' THEN 'pm1' WHEN 'pm10' THEN 'pm10' WHEN 'pm25' THEN 'pm25'
    WHEN 'relativehumidity' THEN 'rh' WHEN 'temperature' THEN 'temperature' WHEN 'um003' THEN 'pm003' END AS target_column
FROM one
), polls AS (
  SELECT DISTINCT ON (poll_id) * FROM latest_payloads
), e AS (
  SELECT poll_id, station_id, polled_at, unnest(results) AS e, generate_subscripts(results, 1) AS pos FROM polls
), entries AS (
  SELECT poll_id, CAST(pos AS INTEGER) AS pos, station_id, polled_at,
    CASE WHEN e.sensorsId IS NULL OR e.sensorsId = 0 THEN e.sensorId ELSE e.sensorsId END AS sensor_id,
    e."value" AS value, e.datetime.utc AS utc
  FROM e
), resolved AS (
  SELECT en.*, c.sensor_id IS NOT NULL AS known, c.target_column
  FROM entries en LEFT JOIN catalog c ON c.sensor_id = en.sensor_id
), usable AS (
  SELECT *, known AND target_column IS NOT NULL AND value IS NOT NULL AS ok FROM resolved
)
SELECT poll_id, station_id, polled_at AS measured_at,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'pm1') AS pm1,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'pm10') AS pm10,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'pm25') AS pm25,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'rh') AS rh,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'temperature') AS temperature,
  arg_max(value, pos) FILTER (WHERE ok AND target_column = 'pm003') AS pm003
FROM usable GROUP BY poll_id, station_id, polled_at
