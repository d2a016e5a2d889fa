-- Shipments of cold-chain products judged against their category's temperature range.
WITH st AS (
  SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM (
    SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id, trim(carrier_id, ' ' || chr(9)) AS carrier_id,
           trim(tracking_number, ' ' || chr(9)) AS tracking_number, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
           trim(destination_zip, ' ' || chr(9)) AS destination_zip, weight_kg, shipped_at, expected_delivery, actual_delivery,
           is_on_time, is_in_full, trim(source_system, ' ' || chr(9)) AS source_system, extracted_at, last_updated
    FROM shipment_extract)
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1),
o AS (SELECT * FROM (SELECT * FROM (
  SELECT trim(order_id, ' ' || chr(9)) AS order_id, trim(customer_id, ' ' || chr(9)) AS customer_id, trim(supplier_id, ' ' || chr(9)) AS supplier_id,
         trim(warehouse_id, ' ' || chr(9)) AS warehouse_id, trim(product_id, ' ' || chr(9)) AS product_id, quantity_ordered, quantity_shipped,
         unit_price, COALESCE(trim(currency, ' ' || chr(9)), 'USD') AS currency, order_date, requested_delivery, actual_delivery,
         COALESCE(trim(status, ' ' || chr(9)), 'PENDING') AS status, trim(source_system, ' ' || chr(9)) AS source_system, extracted_at
  FROM order_feed) 
  WHERE order_id <> '' AND length(order_id) <= 64 AND customer_id <> '' AND length(customer_id) <= 64
    AND supplier_id <> '' AND length(supplier_id) <= 64 AND warehouse_id <> '' AND length(warehouse_id) <= 64
    AND product_id <> '' AND length(product_id) <= 64 AND source_system <> ''
    AND quantity_ordered >= 1 AND quantity_shipped >= 0 AND unit_price >= 0
    AND order_date IS NOT NULL AND requested_delivery IS NOT NULL AND extracted_at IS NOT NULL
    AND length(currency) <= 3 AND status IN ('PENDING', 'CONFIRMED', 'PICKING', 'SHIPPED', 'DELIVERED', 'CANCELLED')) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
p AS (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
c AS (SELECT st.shipment_id, p.product_id, p.category, COALESCE(min_temp_c, 2)::DECIMAL(5,2) AS min_allowed, COALESCE(max_temp_c, 8)::DECIMAL(5,2) AS max_allowed
      FROM st JOIN o USING (order_id) JOIN p ON p.product_id = o.product_id LEFT JOIN temperature_ranges g ON g.category = p.category
      WHERE p.is_cold_chain),
r AS (SELECT DISTINCT ON (device_id, timestamp) shipment_id, device_id, timestamp, temperature_c AS t FROM sensor_readings
      WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)),
m AS (SELECT *, t < min_allowed::DOUBLE OR t > max_allowed::DOUBLE AS outside,
             epoch_us(lead(timestamp) OVER (PARTITION BY shipment_id, device_id ORDER BY timestamp)) - epoch_us(timestamp) AS lasts
      FROM r JOIN c USING (shipment_id)),
s AS (SELECT shipment_id, count(*) AS readings, count(*) FILTER (outside) AS breaches, COALESCE(sum(lasts) FILTER (outside), 0) / 6e7 AS minutes_outside,
             min(t) AS min_temperature, max(t) AS max_temperature FROM m GROUP BY shipment_id)
SELECT shipment_id, product_id, category, min_allowed, max_allowed, COALESCE(readings, 0) AS readings, COALESCE(breaches, 0) AS breaches,
       COALESCE(minutes_outside, 0.0) AS minutes_outside, min_temperature, max_temperature, breaches = 0 AS compliant
FROM c LEFT JOIN s USING (shipment_id)
