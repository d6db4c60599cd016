-- Readings repeating an earlier one (NULL equals NULL), with the kept (smallest) id.
SELECT id, kept_id, station_id, measured_at FROM (
  SELECT id, station_id, measured_at,
    min(id) OVER (PARTITION BY station_id, measured_at, pm1, pm10, pm25, rh, temperature, pm003) AS kept_id
  FROM readings)
WHERE id <> kept_id
