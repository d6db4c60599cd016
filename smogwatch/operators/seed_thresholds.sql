-- Existing thresholds plus the default levels of parameters not present yet.
WITH defaults(parameter, warning_level, danger_level, units) AS (
  VALUES ('pm1', CAST(10 AS DOUBLE), CAST(25 AS DOUBLE), 'µg/m³'),
         ('pm10', CAST(45 AS DOUBLE), CAST(75 AS DOUBLE), 'µg/m³'),
         ('pm25', CAST(15 AS DOUBLE), CAST(35 AS DOUBLE), 'µg/m³'),
         ('rh', CAST(80 AS DOUBLE), CAST(95 AS DOUBLE), '%'),
         ('temperature', CAST(35 AS DOUBLE), CAST(40 AS DOUBLE), '°C'),
         ('pm003', CAST(500 AS DOUBLE), CAST(1000 AS DOUBLE), 'particles/cm³'))
SELECT parameter, warning_level, danger_level, units FROM thresholds
UNION ALL
SELECT d.* FROM defaults d WHERE NOT EXISTS (SELECT 1 FROM thresholds t WHERE t.parameter = d.parameter)
