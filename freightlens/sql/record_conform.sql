-- Rows, valid rows and rejected rows per entity's extract (weather and telemetry by their decoders).
WITH s AS (
  SELECT count(*) AS rows, count_if(trim(shipment_id, ' ' || chr(9)) <> '' AND trim(order_id, ' ' || chr(9)) <> ''
           AND trim(carrier_id, ' ' || chr(9)) <> '' AND trim(origin_warehouse, ' ' || chr(9)) <> ''
           AND trim(destination_zip, ' ' || chr(9)) <> '' AND trim(source_system, ' ' || chr(9)) <> ''
           AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL) AS valid
  FROM shipment_extract),
p AS (SELECT count(*) AS rows, count_if(supplier_id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL) AS valid FROM supplier_master),
w AS (SELECT count(*) AS rows, count_if(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
           AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
           AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
           AND json_type(body, '$.weather[0].main') = 'VARCHAR') AS valid FROM weather_responses)
SELECT 'shipment' AS entity, rows, valid, rows - valid AS rejected FROM s
UNION ALL SELECT 'supplier', rows, valid, rows - valid FROM p
UNION ALL SELECT 'telemetry', count(*), count_if(accepted), count(*) - count_if(accepted) FROM (WITH t AS (SELECT topic, received_at, try(decode(payload)) AS txt FROM telemetry_messages),
p AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM t),
f AS (SELECT *, trim(json_extract_string(j, '$.device_id'), ' ' || chr(9)) AS dev, json_extract_string(j, '$.timestamp') AS ts_s FROM p),
g AS (SELECT *, CASE WHEN regexp_matches(ts_s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') OR regexp_matches(ts_s, '^\d{4}\d{2}\d{2}[T ]\d{2}\d{2}\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN
                  TRY_CAST(regexp_replace(ts_s, '^(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2}):?(\d{2}):?(\d{2})', '\1-\2-\3 \4:\5:\6')
                           || CASE WHEN regexp_matches(ts_s, '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END AS ts FROM f),
r AS (SELECT *, CASE WHEN NOT COALESCE(regexp_matches(topic, '^fleet/telemetry/[^/]+$'), false) THEN 'topic is not a telemetry topic'
         WHEN txt IS NULL THEN 'payload is not valid UTF-8'
         WHEN j IS NULL THEN 'payload is not a JSON object'
         WHEN COALESCE(json_type(j, '$.device_id') <> 'VARCHAR', true) OR COALESCE(dev = '', true) THEN 'device_id missing or not a string'
         WHEN COALESCE(json_type(j, '$.timestamp') <> 'VARCHAR', true) THEN 'timestamp missing or not a string'
         WHEN ts IS NULL THEN 'timestamp is not ISO 8601'
         WHEN NOT (json_type(j, '$.temperature_c') IS NULL OR json_type(j, '$.temperature_c') = 'NULL' OR json_type(j, '$.temperature_c') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.temperature_c') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.temperature_c'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'temperature_c is not a number'
         WHEN NOT (json_type(j, '$.humidity_pct') IS NULL OR json_type(j, '$.humidity_pct') = 'NULL' OR json_type(j, '$.humidity_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.humidity_pct') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.humidity_pct'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'humidity_pct is not a number'
         WHEN NOT (json_type(j, '$.latitude') IS NULL OR json_type(j, '$.latitude') = 'NULL' OR json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.latitude') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.latitude'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'latitude is not a number'
         WHEN NOT (json_type(j, '$.longitude') IS NULL OR json_type(j, '$.longitude') = 'NULL' OR json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.longitude') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.longitude'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'longitude is not a number'
         WHEN NOT (json_type(j, '$.shock_g') IS NULL OR json_type(j, '$.shock_g') = 'NULL' OR json_type(j, '$.shock_g') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.shock_g') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.shock_g'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'shock_g is not a number'
         WHEN NOT (json_type(j, '$.battery_pct') IS NULL OR json_type(j, '$.battery_pct') = 'NULL' OR json_type(j, '$.battery_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') OR (json_type(j, '$.battery_pct') = 'VARCHAR' AND COALESCE(regexp_matches(trim(json_extract_string(j, '$.battery_pct'), ' ' || chr(9)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), false))) THEN 'battery_pct is not a number'
       END AS reason FROM g)
SELECT topic, received_at, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN dev END AS device_id,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.shipment_id') END AS shipment_id,
       CASE WHEN reason IS NULL THEN ts END AS timestamp,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.temperature_c') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.temperature_c'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.temperature_c') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.temperature_c')::DOUBLE END END AS temperature_c, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.humidity_pct') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.humidity_pct'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.humidity_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.humidity_pct')::DOUBLE END END AS humidity_pct, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.latitude') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.latitude'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.latitude')::DOUBLE END END AS latitude, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.longitude') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.longitude'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.longitude')::DOUBLE END END AS longitude, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.shock_g') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.shock_g'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.shock_g') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.shock_g')::DOUBLE END END AS shock_g, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.battery_pct') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.battery_pct'), ' ' || chr(9)) AS DOUBLE) WHEN json_type(j, '$.battery_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') THEN json_extract(j, '$.battery_pct')::DOUBLE END END AS battery_pct
FROM r)
UNION ALL SELECT 'weather', rows, valid, rows - valid FROM w
