-- Every shipment with the latest weather snapshot at its origin in the 24 hours before it left.
WITH t AS (
  SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id,
         trim(carrier_id, ' ' || chr(9)) AS carrier_id, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
         trim(destination_zip, ' ' || chr(9)) AS destination_zip, trim(source_system, ' ' || chr(9)) AS source_system,
         shipped_at, expected_delivery, actual_delivery, is_on_time, extracted_at, last_updated FROM shipment_extract),
st AS (SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM t
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1),
pc AS (SELECT warehouse_id, arg_max(postal_code, updated_at) AS postal_code FROM warehouse_sites GROUP BY ALL),
wx AS (SELECT location_id, fetched_at AS timestamp, json_extract(body, '$.main.temp')::DOUBLE AS temp_c,
         json_extract(body, '$.main.humidity')::DOUBLE AS humidity_pct, json_extract(body, '$.wind.speed')::DOUBLE * 3.6 AS wind_kmh,
         json_extract_string(body, '$.weather[0].main') AS condition,
         COALESCE(json_extract(body, '$.rain."1h"')::DOUBLE, 0.0) AS precip_mm
  FROM weather_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.weather[0].main') = 'VARCHAR'),
f AS (SELECT st.*, wx.* EXCLUDE (location_id) FROM st LEFT JOIN pc ON pc.warehouse_id = st.origin_warehouse
  LEFT JOIN wx ON wx.location_id = pc.postal_code AND wx.timestamp BETWEEN st.shipped_at - INTERVAL 24 HOURS AND st.shipped_at)
SELECT shipment_id, origin_warehouse, shipped_at, timestamp AS weather_at, condition, temp_c, precip_mm, wind_kmh FROM f
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY timestamp DESC NULLS LAST) = 1
