-- Hourly history as one wide row per station and hour; repeated values averaged.
WITH usable AS (
  SELECT location_id AS station_id,
    CAST(strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS measured_at,
    CASE parameter WHEN 'pm1' THEN 'pm1' WHEN 'pm10' THEN 'pm10' WHEN 'pm25' THEN 'pm25'
      WHEN 'relativehumidity' THEN 'rh' WHEN 'temperature' THEN 'temperature'
      WHEN 'um003' THEN 'pm003' WHEN 'pm003' THEN 'pm003' END AS col,
    value
  FROM history_export
  WHERE regexp_full_match(datetimeUtc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND value IS NOT NULL
)
SELECT station_id, measured_at,
  avg(CASE WHEN col = 'pm1' THEN value END) AS pm1,
  avg(CASE WHEN col = 'pm10' THEN value END) AS pm10,
  avg(CASE WHEN col = 'pm25' THEN value END) AS pm25,
  avg(CASE WHEN col = 'rh' THEN value END) AS rh,
  avg(CASE WHEN col = 'temperature' THEN value END) AS temperature,
  avg(CASE WHEN col = 'pm003' THEN value END) AS pm003
FROM usable WHERE col IS NOT NULL AND measured_at IS NOT NULL
GROUP BY 1, 2
