-- Five-minute device windows with empty windows between readings.
WITH r AS (
  SELECT device_id, make_timestamp((epoch_us(timestamp) // 300000000) * 300000000) AS w,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS t,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS h,
         CASE WHEN isnan(shock_g) THEN NULL ELSE shock_g END AS s
  FROM sensor_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
a AS (SELECT device_id, w, avg(t) AS temperature_c_mean, min(t) AS temperature_c_min, max(t) AS temperature_c_max,
             avg(h) AS humidity_pct_mean, min(h) AS humidity_pct_min, max(h) AS humidity_pct_max, max(s) AS shock_g_max
      FROM r GROUP BY ALL),
g AS (SELECT device_id, unnest(generate_series(min(w), max(w), INTERVAL 5 MINUTE)) AS w FROM a GROUP BY device_id)
SELECT g.device_id, g.w AS timestamp, temperature_c_mean, temperature_c_min, temperature_c_max,
       humidity_pct_mean, humidity_pct_min, humidity_pct_max, shock_g_max
FROM g LEFT JOIN a USING (device_id, w)
