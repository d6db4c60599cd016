WITH long AS (
    SELECT station_id, id, measured_at, parameter, value
    FROM readings UNPIVOT (value FOR parameter IN (pm1, pm10, pm25, rh, temperature, pm003))
), levelled AS (
    SELECT l.*, value >= danger_level AS danger, value >= danger_level OR value >= warning_level AS crossed
    FROM long l JOIN thresholds t USING (parameter)
    WHERE value IS NOT NULL AND NOT isnan(value)
), numbered AS (
    SELECT *, sum(CASE WHEN crossed THEN 0 ELSE 1 END) OVER (
                  PARTITION BY station_id, parameter ORDER BY measured_at, id) AS run,
           row_number() OVER (PARTITION BY station_id, parameter ORDER BY measured_at DESC, id DESC) AS from_end
    FROM levelled
)
SELECT arg_min(id, (measured_at, id)) AS first_id, parameter, station_id, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, count(*) AS n_readings, max(value) AS peak_value,
       CASE WHEN bool_or(danger) THEN 'danger' ELSE 'warning' END AS severity, min(from_end) = 1 AS is_open
FROM numbered WHERE crossed
GROUP BY station_id, parameter, run
