-- Devices whose latest battery reading is under 20 percent while their shipment is not delivered.
WITH shipments AS (SELECT shipment_id, order_id, carrier_id, tracking_number, origin_warehouse, destination_zip, weight_kg, shipped_at,
       expected_delivery, actual_delivery, is_on_time, last_updated FROM (
  SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM (
    SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id, trim(carrier_id, ' ' || chr(9)) AS carrier_id,
           trim(tracking_number, ' ' || chr(9)) AS tracking_number, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
           trim(destination_zip, ' ' || chr(9)) AS destination_zip, weight_kg, shipped_at, expected_delivery, actual_delivery,
           is_on_time, is_in_full, trim(source_system, ' ' || chr(9)) AS source_system, extracted_at, last_updated
    FROM shipment_extract)
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1)),
batteries AS (
  SELECT device_id, shipment_id, timestamp AS reading_time, battery_pct FROM sensor_readings
  UNION ALL SELECT device_id, shipment_id, reported_at, battery_pct FROM tracker_status),
latest AS (
  SELECT * FROM batteries WHERE battery_pct IS NOT NULL AND NOT isnan(battery_pct)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reading_time DESC, battery_pct, shipment_id NULLS LAST) = 1)
SELECT device_id, shipment_id, reading_time, battery_pct, carrier_id, expected_delivery
FROM latest JOIN shipments USING (shipment_id)
WHERE battery_pct < 20 AND actual_delivery IS NULL
