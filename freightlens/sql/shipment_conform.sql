-- Shipments trimmed and checked for mandatory fields.
WITH t AS (
  SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id,
         trim(carrier_id, ' ' || chr(9)) AS carrier_id, trim(tracking_number, ' ' || chr(9)) AS tracking_number,
         trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse, trim(destination_zip, ' ' || chr(9)) AS destination_zip,
         weight_kg, shipped_at, expected_delivery, actual_delivery, is_on_time, is_in_full,
         trim(source_system, ' ' || chr(9)) AS source_system, extracted_at, last_updated
  FROM shipment_extract),
e AS (SELECT *, list_filter([
    CASE WHEN carrier_id IS NULL OR carrier_id = '' THEN 'carrier_id' END,
    CASE WHEN destination_zip IS NULL OR destination_zip = '' THEN 'destination_zip' END,
    CASE WHEN expected_delivery IS NULL THEN 'expected_delivery' END,
    CASE WHEN extracted_at IS NULL THEN 'extracted_at' END,
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'order_id' END,
    CASE WHEN origin_warehouse IS NULL OR origin_warehouse = '' THEN 'origin_warehouse' END,
    CASE WHEN shipment_id IS NULL OR shipment_id = '' THEN 'shipment_id' END,
    CASE WHEN shipped_at IS NULL THEN 'shipped_at' END,
    CASE WHEN source_system IS NULL OR source_system = '' THEN 'source_system' END], lambda x: x IS NOT NULL) AS errors FROM t)
SELECT * EXCLUDE (errors), len(errors) = 0 AS is_valid, errors FROM e
