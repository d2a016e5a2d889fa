-- Readings with |z| >= 2.5 against statistics pooled over all readings.
WITH v AS (SELECT device_id, timestamp, temperature_c AS value FROM sensor_readings WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)),
s AS (SELECT  count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sd FROM v )
SELECT device_id, timestamp, 'temperature_c' AS metric, value, round(abs((value - mu) / sd), 2) AS z_score
FROM v CROSS JOIN s WHERE n >= 5 AND sd <> 0 AND abs((value - mu) / sd) >= 2.5
