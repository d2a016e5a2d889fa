-- Demand per product and warehouse with that day's summarised weather.
SELECT dm.*, s.temp_c_mean, s.precip_mm_sum, s.wind_kmh_max FROM (SELECT d.demand_date, d.product_id, d.warehouse_id, p.warehouse_postal_code, d.quantity FROM
  (SELECT order_date AS demand_date, product_id, warehouse_id, sum(quantity_ordered)::BIGINT AS quantity FROM order_feed
   WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL) d
  LEFT JOIN (SELECT warehouse_id, arg_max(postal_code, updated_at) AS warehouse_postal_code FROM warehouse_sites GROUP BY ALL) p USING (warehouse_id)) dm
LEFT JOIN (SELECT location_id, (timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*) AS snapshots, avg(temp_c) AS temp_c_mean, sum(precip_mm) AS precip_mm_sum, max(wind_kmh) AS wind_kmh_max FROM (SELECT location_id, fetched_at AS timestamp, json_extract(body, '$.main.temp')::DOUBLE AS temp_c,
         json_extract(body, '$.main.humidity')::DOUBLE AS humidity_pct, json_extract(body, '$.wind.speed')::DOUBLE * 3.6 AS wind_kmh,
         json_extract_string(body, '$.weather[0].main') AS condition,
         COALESCE(json_extract(body, '$.rain."1h"')::DOUBLE, 0.0) AS precip_mm
  FROM weather_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.weather[0].main') = 'VARCHAR') GROUP BY ALL) s ON s.location_id = dm.warehouse_postal_code AND s.day = dm.demand_date
