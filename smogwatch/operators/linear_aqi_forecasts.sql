-- Linear index and category of every stored forecast.
WITH a AS (SELECT forecast_id, station_id, CASE WHEN pm25_predicted IS NULL OR pm10_predicted IS NULL THEN NULL ELSE greatest(CAST(trunc(least(pm25_predicted / CAST(35 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER), CAST(trunc(least(pm10_predicted / CAST(75 AS DOUBLE) * CAST(100 AS DOUBLE), CAST(500 AS DOUBLE))) AS INTEGER)) END AS aqi_predicted FROM forecasts)
SELECT forecast_id, station_id, aqi_predicted,
  CASE WHEN aqi_predicted IS NULL THEN NULL WHEN aqi_predicted <= 50 THEN 'Good' WHEN aqi_predicted <= 100 THEN 'Moderate'
    WHEN aqi_predicted <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi_predicted <= 200 THEN 'Unhealthy'
    WHEN aqi_predicted <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category
FROM a
