-- The six newest readings of every station, numbered oldest first.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, id DESC) AS r FROM readings
), kept AS (
  SELECT *, count(*) OVER (PARTITION BY station_id) AS k FROM ranked WHERE r <= 6
)
SELECT station_id, CAST(k - r + 1 AS INTEGER) AS pos, id, measured_at, pm1, pm10, pm25, rh, temperature, pm003 FROM kept
