-- Per shipment breach counts, share, extremes and span.
WITH d AS (SELECT DISTINCT ON (device_id, timestamp) * FROM sensor_readings),
v AS (SELECT shipment_id, timestamp, CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS t FROM d WHERE shipment_id IS NOT NULL)
SELECT shipment_id, count(*) AS readings, count(t) AS valid_readings, count_if(t < 2.0 OR t > 8.0) AS breaches,
       COALESCE(100.0::DOUBLE * count_if(t < 2.0 OR t > 8.0) / NULLIF(count(t), 0), 0.0) AS breach_pct,
       min(t) AS min_temperature, max(t) AS max_temperature, min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM v GROUP BY shipment_id
