-- One row per sensor id in the metadata payloads, with its station, parameter, units and target column.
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
