-- Readings with |z| >= 2.5 against their own device's statistics.
WITH v AS (SELECT device_id, timestamp, temperature_c AS value FROM sensor_readings WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)),
s AS (SELECT device_id, count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sd FROM v GROUP BY device_id)
SELECT device_id, timestamp, 'temperature_c' AS metric, value, round(abs((value - mu) / sd), 2) AS z_score
FROM v JOIN s USING (device_id) WHERE n >= 5 AND sd <> 0 AND abs((value - mu) / sd) >= 2.5
