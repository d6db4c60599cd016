-- Pooled RMSE and MAE of pm25 and pm10 errors per model version.
WITH rf AS (
WITH cand AS (
  SELECT station_id, id, measured_at, pm25, pm10 FROM readings WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL
), pairs AS (
  SELECT f.*, c.id AS actual_id, c.measured_at, c.pm25 AS pm25_actual, c.pm10 AS pm10_actual,
    row_number() OVER (PARTITION BY f.forecast_id ORDER BY c.measured_at, c.id) AS r
  FROM forecasts f JOIN cand c ON c.station_id = f.station_id AND c.measured_at > f.inputs_until
), m AS (
  SELECT *, abs(pm25_predicted - pm25_actual) AS pm25_error, abs(pm10_predicted - pm10_actual) AS pm10_error,
    CASE WHEN pm25_predicted IS NULL OR pm10_predicted IS NULL THEN NULL ELSE greatest(CAST(trunc(least(pm25_predicted / CAST(35 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER), CAST(trunc(least(pm10_predicted / CAST(75 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER)) END AS aqi_predicted,
    CASE WHEN pm25_actual IS NULL OR pm10_actual IS NULL THEN NULL ELSE greatest(CAST(trunc(least(pm25_actual / CAST(35 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER), CAST(trunc(least(pm10_actual / CAST(75 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER)) END AS aqi_actual
  FROM pairs WHERE r = 1
)
SELECT forecast_id, station_id, model_version, predicted_at, inputs_until, actual_id, measured_at,
  pm25_predicted, pm10_predicted, pm25_actual, pm10_actual, pm25_error, pm10_error, aqi_predicted, aqi_actual,
  CASE WHEN aqi_predicted IS NULL THEN NULL WHEN aqi_predicted <= 50 THEN 'Good' WHEN aqi_predicted <= 100 THEN 'Moderate'
    WHEN aqi_predicted <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi_predicted <= 200 THEN 'Unhealthy'
    WHEN aqi_predicted <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category
FROM m
)
SELECT model_version, count(*) AS n_matched,
  sqrt(sum(coalesce(pm25_error * pm25_error, 0) + coalesce(pm10_error * pm10_error, 0)) / (count(pm25_error) + count(pm10_error))) AS rmse,
  sum(coalesce(pm25_error, 0) + coalesce(pm10_error, 0)) / (count(pm25_error) + count(pm10_error)) AS mae
FROM rf GROUP BY model_version HAVING count(pm25_error) + count(pm10_error) > 0
