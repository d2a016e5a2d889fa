-- Orphan keys in the order and shipment facts.
WITH o AS (SELECT * FROM (SELECT * FROM (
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
st AS (
  SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM (
    SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id, trim(carrier_id, ' ' || chr(9)) AS carrier_id,
           trim(tracking_number, ' ' || chr(9)) AS tracking_number, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
           trim(destination_zip, ' ' || chr(9)) AS destination_zip, weight_kg, shipped_at, expected_delivery, actual_delivery,
           is_on_time, is_in_full, trim(source_system, ' ' || chr(9)) AS source_system, extracted_at, last_updated
    FROM shipment_extract)
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1),
fo AS (SELECT (SELECT max(v.supplier_sk) FROM (SELECT *, min(effective_from) OVER (PARTITION BY supplier_id) AS first_from FROM supplier_versions) v
   WHERE v.supplier_id = o.supplier_id AND (v.effective_from = v.first_from OR v.effective_from <= o.order_date::TIMESTAMP)
     AND (v.effective_to IS NULL OR o.order_date::TIMESTAMP < v.effective_to)) AS supplier_sk,
              o.warehouse_id IN (SELECT warehouse_id FROM warehouse_sites) AS wh_ok,
              o.product_id IN (SELECT product_id FROM product_catalog) AS pr_ok FROM o),
fs AS (SELECT st.carrier_id IN (SELECT carrier_id FROM carrier_list) AS ca_ok,
              st.origin_warehouse IN (SELECT warehouse_id FROM warehouse_sites) AS ow_ok FROM st),
g AS (SELECT 'fact_order.supplier_sk' AS subject, count_if(supplier_sk IS NULL)::DOUBLE AS observed FROM fo
      UNION ALL SELECT 'fact_order.warehouse_sk', count_if(NOT wh_ok)::DOUBLE FROM fo
      UNION ALL SELECT 'fact_order.product_sk', count_if(NOT pr_ok)::DOUBLE FROM fo
      UNION ALL SELECT 'fact_shipment.carrier_sk', count_if(NOT ca_ok)::DOUBLE FROM fs
      UNION ALL SELECT 'fact_shipment.origin_warehouse_sk', count_if(NOT ow_ok)::DOUBLE FROM fs)
SELECT 'key_resolution' AS "check", subject, observed, observed = 0 AS passed FROM g
