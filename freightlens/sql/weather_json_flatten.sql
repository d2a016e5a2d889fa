-- Accepted weather responses as typed snapshots.
SELECT location_id, fetched_at AS timestamp, json_extract(body, '$.main.temp')::DOUBLE AS temp_c,
         json_extract(body, '$.main.humidity')::DOUBLE AS humidity_pct, json_extract(body, '$.wind.speed')::DOUBLE * 3.6 AS wind_kmh,
         json_extract_string(body, '$.weather[0].main') AS condition,
         COALESCE(json_extract(body, '$.rain."1h"')::DOUBLE, 0.0) AS precip_mm
  FROM weather_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.weather[0].main') = 'VARCHAR'
