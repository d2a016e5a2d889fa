-- A critical alert per reading outside 2-8 °C.
SELECT device_id, shipment_id, timestamp, 'temperature_c' AS metric, temperature_c AS value, 2.0::DOUBLE AS min_allowed,
       8.0::DOUBLE AS max_allowed, 'CRITICAL' AS severity
FROM sensor_readings WHERE NOT isnan(temperature_c) AND (temperature_c < 2.0 OR temperature_c > 8.0)
