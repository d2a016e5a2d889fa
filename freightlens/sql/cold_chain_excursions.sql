-- Maximal runs of consecutive out-of-range readings per device.
WITH d AS (SELECT DISTINCT device_id, timestamp, temperature_c AS t FROM sensor_readings
           WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)),
f AS (SELECT *, (t < 2.0 OR t > 8.0) AS breach,
             row_number() OVER (PARTITION BY device_id ORDER BY timestamp)
             - row_number() OVER (PARTITION BY device_id, (t < 2.0 OR t > 8.0) ORDER BY timestamp) AS grp
      FROM d)
SELECT device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       min(t) AS min_temperature, max(t) AS max_temperature
FROM f WHERE breach GROUP BY device_id, grp
