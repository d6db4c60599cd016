-- Each reading's measures at or above their warning or danger level.
WITH long AS (
  UNPIVOT (SELECT id, station_id, measured_at, pm1, pm10, pm25, rh, temperature, pm003 FROM readings)
  ON pm1, pm10, pm25, rh, temperature, pm003 INTO NAME failed_parameter VALUE value
)
SELECT l.id, l.failed_parameter, l.station_id, l.measured_at, l.value,
  CASE WHEN l.value >= t.danger_level THEN t.danger_level ELSE t.warning_level END AS threshold,
  CASE WHEN l.value >= t.danger_level THEN 'danger' ELSE 'warning' END AS severity
FROM long l JOIN thresholds t ON t.parameter = l.failed_parameter
WHERE l.value >= t.warning_level OR l.value >= t.danger_level
