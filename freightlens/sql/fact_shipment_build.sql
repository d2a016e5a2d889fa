-- Shipment facts with carrier and origin keys and delivery flags.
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
wh AS (
  WITH r AS (SELECT DISTINCT ON (warehouse_id, updated_at) * FROM warehouse_sites),
  o AS (SELECT *, lag(struct_pack(name, country, city, postal_code, lat, lon, capacity_units)) OVER w AS prev, row_number() OVER w AS pos
        FROM r WINDOW w AS (PARTITION BY warehouse_id ORDER BY updated_at)),
  v AS (SELECT warehouse_id, (updated_at AT TIME ZONE 'UTC') AS effective_from FROM o
        WHERE pos = 1 OR NOT (prev.name IS NOT DISTINCT FROM name AND prev.country IS NOT DISTINCT FROM country
                              AND prev.city IS NOT DISTINCT FROM city AND prev.postal_code IS NOT DISTINCT FROM postal_code
                              AND prev.lat IS NOT DISTINCT FROM lat AND prev.lon IS NOT DISTINCT FROM lon
                              AND prev.capacity_units IS NOT DISTINCT FROM capacity_units))
  SELECT warehouse_id, ('0x' || substr(md5(warehouse_id || '|' || epoch_us(effective_from)::VARCHAR), 1, 15))::BIGINT AS warehouse_sk,
         CASE WHEN row_number() OVER (PARTITION BY warehouse_id ORDER BY effective_from) = 1 THEN NULL ELSE effective_from END AS lo,
         lead(effective_from) OVER (PARTITION BY warehouse_id ORDER BY effective_from) AS hi
  FROM v),
ca AS (SELECT DISTINCT carrier_id FROM carrier_list)
SELECT st.shipment_id, st.order_id, CASE WHEN ca.carrier_id IS NOT NULL THEN ('0x' || substr(md5(st.carrier_id), 1, 15))::BIGINT END AS carrier_sk,
       (SELECT max(wh.warehouse_sk) FROM wh WHERE wh.warehouse_id = st.origin_warehouse
          AND (wh.lo IS NULL OR wh.lo <= (st.shipped_at AT TIME ZONE 'UTC')) AND (wh.hi IS NULL OR (st.shipped_at AT TIME ZONE 'UTC') < wh.hi)) AS origin_warehouse_sk,
       st.destination_zip, st.shipped_at, st.expected_delivery AS expected_delivery_key, st.actual_delivery AS actual_delivery_key,
       st.is_on_time, COALESCE(st.is_in_full, o.quantity_shipped >= o.quantity_ordered) AS is_in_full, st.weight_kg, st.source_system
FROM st LEFT JOIN o ON o.order_id = st.order_id LEFT JOIN ca ON ca.carrier_id = st.carrier_id
