-- Weather facts, one per location and snapshot time.
SELECT md5(location_id || '|' || epoch_us(timestamp)::VARCHAR) AS weather_id, location_id, timestamp AS snapshot_timestamp,
         TRY_CAST(CAST(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS VARCHAR) AS DECIMAL(7,3)) AS temp_c, TRY_CAST(CAST(CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS VARCHAR) AS DECIMAL(5,2)) AS humidity_pct, TRY_CAST(CAST(CASE WHEN isnan(wind_kmh) THEN NULL ELSE wind_kmh END AS VARCHAR) AS DECIMAL(5,2)) AS wind_kmh,
         TRY_CAST(CAST(CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS VARCHAR) AS DECIMAL(5,2)) AS precip_mm, condition
  FROM (SELECT DISTINCT ON (location_id, timestamp) * FROM (
  SELECT location_id, fetched_at AS timestamp, json_extract(body, '$.main.temp')::DOUBLE AS temp_c,
         json_extract(body, '$.main.humidity')::DOUBLE AS humidity_pct, json_extract(body, '$.wind.speed')::DOUBLE * 3.6 AS wind_kmh,
         json_extract_string(body, '$.weather[0].main') AS condition, COALESCE(json_extract(body, '$.rain."1h"')::DOUBLE, 0.0) AS precip_mm
  FROM weather_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT')
    AND json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT') AND json_type(body, '$.weather[0].main') = 'VARCHAR'))
