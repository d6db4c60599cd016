-- Position of each reading in its station's series and the gap to the previous reading.
SELECT id, station_id, measured_at,
  row_number() OVER w AS seq,
  CAST(epoch_us(measured_at) - epoch_us(lag(measured_at) OVER w) AS DOUBLE) / 1e6 AS gap_seconds
FROM readings
WINDOW w AS (PARTITION BY station_id ORDER BY measured_at, id)
