-- Per-carrier delivery performance over the latest shipment states.
WITH t AS (
  SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id,
         trim(carrier_id, ' ' || chr(9)) AS carrier_id, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
         trim(destination_zip, ' ' || chr(9)) AS destination_zip, trim(source_system, ' ' || chr(9)) AS source_system,
         shipped_at, expected_delivery, actual_delivery, is_on_time, extracted_at, last_updated FROM shipment_extract),
st AS (SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM t
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1)
SELECT carrier_id, count(*) AS shipments, count(actual_delivery) AS delivered,
       COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND is_on_time) / NULLIF(count(actual_delivery), 0), 0.0) AS on_time_pct,
       avg(CASE WHEN actual_delivery IS NOT NULL THEN actual_delivery - (shipped_at AT TIME ZONE 'UTC')::DATE END) AS avg_transit_days
FROM st GROUP BY carrier_id
