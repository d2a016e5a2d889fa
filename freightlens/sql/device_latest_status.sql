-- Each device's reading count and its state at the last reading.
WITH d AS (SELECT DISTINCT ON (device_id, timestamp) * FROM sensor_readings),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC) = 1),
c AS (SELECT device_id, count(*) AS readings FROM d GROUP BY device_id)
SELECT c.device_id, readings, l.timestamp AS last_seen, l.shipment_id,
       CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END AS battery_pct,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c
FROM c JOIN l USING (device_id)
