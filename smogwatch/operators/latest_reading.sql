-- The newest reading of every station by (measured_at, id).
SELECT station_id, id, measured_at, pm1, pm10, pm25, rh, temperature, pm003
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, id DESC) AS r FROM readings)
WHERE r = 1
