-- Threshold crossings per station, UTC day, parameter and severity.
WITH long AS (
  UNPIVOT (SELECT id, station_id, measured_at, pm1, pm10, pm25, rh, temperature, pm003 FROM readings)
  ON pm1, pm10, pm25, rh, temperature, pm003 INTO NAME failed_parameter VALUE value
), details AS (
  SELECT l.station_id, l.measured_at, l.failed_parameter, l.value,
    CASE WHEN l.value >= t.danger_level THEN 'danger' ELSE 'warning' END AS severity
  FROM long l JOIN thresholds t ON t.parameter = l.failed_parameter
  WHERE l.value >= t.warning_level OR l.value >= t.danger_level
)
SELECT station_id, CAST(timezone('UTC', measured_at) AS DATE) AS day, failed_parameter, severity,
  count(*) AS n_readings, max(value) AS max_value
FROM details GROUP BY 1, 2, 3, 4
