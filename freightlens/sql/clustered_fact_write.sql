-- Telemetry facts as written and read back.
SELECT md5(device_id || '|' || epoch_us(timestamp)::VARCHAR) AS reading_id, device_id, shipment_id, timestamp AS reading_timestamp,
         TRY_CAST(CAST(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS VARCHAR) AS DECIMAL(7,3)) AS temperature_c, TRY_CAST(CAST(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS VARCHAR) AS DECIMAL(5,2)) AS humidity_pct, TRY_CAST(CAST(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS VARCHAR) AS DECIMAL(9,6)) AS latitude, TRY_CAST(CAST(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS VARCHAR) AS DECIMAL(9,6)) AS longitude, TRY_CAST(CAST(CASE WHEN isnan(shock_g) THEN NULL ELSE shock_g END AS VARCHAR) AS DECIMAL(5,2)) AS shock_g, TRY_CAST(CAST(CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END AS VARCHAR) AS DECIMAL(5,2)) AS battery_pct,
         COALESCE(NOT isnan(temperature_c) AND (temperature_c < 2.0 OR temperature_c > 8.0), false) AS is_cold_chain_breach
  FROM (SELECT DISTINCT ON (device_id, timestamp) * FROM sensor_readings)
