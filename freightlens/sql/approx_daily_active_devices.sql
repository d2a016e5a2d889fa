-- Distinct reporting devices per UTC day.
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT device_id) AS active_devices FROM sensor_readings GROUP BY ALL
