-- Stays of each device within 50 km of a warehouse: runs of its consecutive positions there.
WITH p AS (SELECT DISTINCT device_id, timestamp, latitude, longitude FROM sensor_readings
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
s AS (SELECT * FROM (SELECT * FROM warehouse_sites QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY updated_at DESC) = 1)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp) AS i FROM p),
m AS (SELECT device_id, timestamp, i, warehouse_id, 2 * 6371 * asin(sqrt(pow(sin(radians(lat::DOUBLE - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(lat::DOUBLE)) * pow(sin(radians(lon::DOUBLE - longitude) / 2), 2))) AS km FROM n, s),
g AS (SELECT *, i - row_number() OVER (PARTITION BY device_id, warehouse_id ORDER BY i) AS run FROM m WHERE km <= 50)
SELECT device_id, warehouse_id, min(timestamp) AS arrived_at, max(timestamp) AS left_at, count(*) AS positions, min(km) AS nearest_km
FROM g GROUP BY device_id, warehouse_id, run
