-- Runs of legs slower than 1 km/h that last 30 minutes or more.
WITH p AS (SELECT DISTINCT device_id, timestamp, latitude, longitude FROM sensor_readings
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
l AS (SELECT *, lag(timestamp) OVER w AS t0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0, row_number() OVER w AS i
  FROM p WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)),
g AS (SELECT *, i - row_number() OVER (PARTITION BY device_id ORDER BY i) AS run FROM l
  WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2))) / (epoch_us(timestamp) - epoch_us(t0)) * 3.6e9 < 1)
SELECT device_id, min(t0) AS started_at, max(timestamp) AS ended_at, (epoch_us(max(timestamp)) - epoch_us(min(t0))) / 6e7 AS minutes,
       count(*) + 1 AS positions, arg_min(lat0, t0) AS latitude, arg_min(lon0, t0) AS longitude
FROM g GROUP BY device_id, run HAVING minutes >= 30
