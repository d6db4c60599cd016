-- Mean and count of non-NULL values per station, UTC day and stored parameter name.
WITH dedup AS (SELECT DISTINCT ON (reading_id) * FROM parameter_readings),
grouped AS (
  SELECT station_id, CAST(timezone('UTC', measured_at) AS DATE) AS day, parameter,
    sum(CAST(round(value * 1000000) AS HUGEINT)) AS s, count(value) AS n_values
  FROM dedup WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT station_id, day, parameter,
  CAST(sign(s) * ((2 * abs(s) + 100 * n_values) // (200 * n_values)) AS DOUBLE) / CAST(10000 AS DOUBLE) AS avg_value,
  n_values
FROM grouped
