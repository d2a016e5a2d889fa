-- Lane KPIs over the shipment facts.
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
f AS (SELECT st.origin_warehouse, substr(st.destination_zip, 1, 5) AS zip5, st.actual_delivery, COALESCE(st.is_on_time, false) AS ot,
             COALESCE(COALESCE(st.is_in_full, o.quantity_shipped >= o.quantity_ordered), false) AS inf
      FROM st LEFT JOIN o ON o.order_id = st.order_id)
SELECT origin_warehouse, zip5, count(*) AS shipments, count(actual_delivery) AS delivered,
       COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND ot) / NULLIF(count(actual_delivery), 0), 0.0) AS on_time_pct,
       COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND inf) / NULLIF(count(actual_delivery), 0), 0.0) AS in_full_pct,
       COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND ot AND inf) / NULLIF(count(actual_delivery), 0), 0.0) AS otif_pct
FROM f GROUP BY ALL
