-- Order facts without the load time: keys resolved as of the order date.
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
pr AS (SELECT DISTINCT product_id FROM product_catalog)
SELECT o.order_id, (SELECT max(v.supplier_sk) FROM (SELECT *, min(effective_from) OVER (PARTITION BY supplier_id) AS first_from FROM supplier_versions) v
   WHERE v.supplier_id = o.supplier_id AND (v.effective_from = v.first_from OR v.effective_from <= o.order_date::TIMESTAMP)
     AND (v.effective_to IS NULL OR o.order_date::TIMESTAMP < v.effective_to)) AS supplier_sk,
       (SELECT max(wh.warehouse_sk) FROM wh WHERE wh.warehouse_id = o.warehouse_id
          AND (wh.lo IS NULL OR wh.lo <= o.order_date::TIMESTAMP) AND (wh.hi IS NULL OR o.order_date::TIMESTAMP < wh.hi)) AS warehouse_sk,
       CASE WHEN pr.product_id IS NOT NULL THEN ('0x' || substr(md5(o.product_id || '|' || epoch_us(TIMESTAMP '2026-07-01 00:00:00')::VARCHAR), 1, 15))::BIGINT END AS product_sk,
       o.order_date AS order_date_key, o.requested_delivery AS requested_delivery_key, o.actual_delivery AS actual_delivery_key,
       o.quantity_ordered, o.quantity_shipped, o.unit_price, o.currency, o.status, o.source_system
FROM o LEFT JOIN pr ON pr.product_id = o.product_id
