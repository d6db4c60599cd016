-- Every window of six consecutive complete readings per station.
WITH c AS (
  SELECT * FROM readings WHERE pm1 IS NOT NULL AND pm10 IS NOT NULL AND pm25 IS NOT NULL
), w AS (
  SELECT station_id, id AS input_id, measured_at AS inputs_until,
  row_number() OVER o AS j,
  lag(pm1, 5) OVER o AS pm1_t_minus_6,
  lag(pm10, 5) OVER o AS pm10_t_minus_6,
  lag(pm25, 5) OVER o AS pm25_t_minus_6,
  lag(rh, 5) OVER o AS rh_t_minus_6,
  lag(temperature, 5) OVER o AS temperature_t_minus_6,
  lag(pm003, 5) OVER o AS pm003_t_minus_6,
  lag(pm1, 4) OVER o AS pm1_t_minus_5,
  lag(pm10, 4) OVER o AS pm10_t_minus_5,
  lag(pm25, 4) OVER o AS pm25_t_minus_5,
  lag(rh, 4) OVER o AS rh_t_minus_5,
  lag(temperature, 4) OVER o AS temperature_t_minus_5,
  lag(pm003, 4) OVER o AS pm003_t_minus_5,
  lag(pm1, 3) OVER o AS pm1_t_minus_4,
  lag(pm10, 3) OVER o AS pm10_t_minus_4,
  lag(pm25, 3) OVER o AS pm25_t_minus_4,
  lag(rh, 3) OVER o AS rh_t_minus_4,
  lag(temperature, 3) OVER o AS temperature_t_minus_4,
  lag(pm003, 3) OVER o AS pm003_t_minus_4,
  lag(pm1, 2) OVER o AS pm1_t_minus_3,
  lag(pm10, 2) OVER o AS pm10_t_minus_3,
  lag(pm25, 2) OVER o AS pm25_t_minus_3,
  lag(rh, 2) OVER o AS rh_t_minus_3,
  lag(temperature, 2) OVER o AS temperature_t_minus_3,
  lag(pm003, 2) OVER o AS pm003_t_minus_3,
  lag(pm1, 1) OVER o AS pm1_t_minus_2,
  lag(pm10, 1) OVER o AS pm10_t_minus_2,
  lag(pm25, 1) OVER o AS pm25_t_minus_2,
  lag(rh, 1) OVER o AS rh_t_minus_2,
  lag(temperature, 1) OVER o AS temperature_t_minus_2,
  lag(pm003, 1) OVER o AS pm003_t_minus_2,
  pm1 AS pm1_t_minus_1,
  pm10 AS pm10_t_minus_1,
  pm25 AS pm25_t_minus_1,
  rh AS rh_t_minus_1,
  temperature AS temperature_t_minus_1,
  pm003 AS pm003_t_minus_1
  FROM c WINDOW o AS (PARTITION BY station_id ORDER BY measured_at, id)
)
SELECT station_id, input_id, inputs_until, pm1_t_minus_6, pm10_t_minus_6, pm25_t_minus_6, rh_t_minus_6, temperature_t_minus_6, pm003_t_minus_6, pm1_t_minus_5, pm10_t_minus_5, pm25_t_minus_5, rh_t_minus_5, temperature_t_minus_5, pm003_t_minus_5, pm1_t_minus_4, pm10_t_minus_4, pm25_t_minus_4, rh_t_minus_4, temperature_t_minus_4, pm003_t_minus_4, pm1_t_minus_3, pm10_t_minus_3, pm25_t_minus_3, rh_t_minus_3, temperature_t_minus_3, pm003_t_minus_3, pm1_t_minus_2, pm10_t_minus_2, pm25_t_minus_2, rh_t_minus_2, temperature_t_minus_2, pm003_t_minus_2, pm1_t_minus_1, pm10_t_minus_1, pm25_t_minus_1, rh_t_minus_1, temperature_t_minus_1, pm003_t_minus_1 FROM w WHERE j >= 6
