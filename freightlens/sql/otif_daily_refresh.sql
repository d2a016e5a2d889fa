-- On-time-in-full per delivery day, as of midnight after the next day and by the latest states.
WITH t AS (
  SELECT trim(order_id, ' ' || chr(9)) AS order_id, trim(customer_id, ' ' || chr(9)) AS customer_id,
         trim(supplier_id, ' ' || chr(9)) AS supplier_id, trim(warehouse_id, ' ' || chr(9)) AS warehouse_id,
         trim(product_id, ' ' || chr(9)) AS product_id, quantity_ordered, quantity_shipped, unit_price,
         COALESCE(trim(currency, ' ' || chr(9)), 'USD') AS currency, order_date, requested_delivery, actual_delivery,
         COALESCE(trim(status, ' ' || chr(9)), 'PENDING') AS status, trim(source_system, ' ' || chr(9)) AS source_system,
         extracted_at
  FROM order_feed),
v AS (
  SELECT * FROM t
  WHERE order_id <> '' AND length(order_id) <= 64 AND customer_id <> '' AND length(customer_id) <= 64
    AND supplier_id <> '' AND length(supplier_id) <= 64 AND warehouse_id <> '' AND length(warehouse_id) <= 64
    AND product_id <> '' AND length(product_id) <= 64 AND source_system <> ''
    AND quantity_ordered >= 1 AND quantity_shipped >= 0 AND unit_price >= 0
    AND order_date IS NOT NULL AND requested_delivery IS NOT NULL AND extracted_at IS NOT NULL
    AND length(currency) <= 3 AND status IN ('PENDING', 'CONFIRMED', 'PICKING', 'SHIPPED', 'DELIVERED', 'CANCELLED')),
w AS (SELECT DISTINCT actual_delivery AS d FROM v WHERE actual_delivery IS NOT NULL),
p AS (SELECT w.d, v.* FROM w JOIN v ON (v.extracted_at AT TIME ZONE 'UTC') < w.d + INTERVAL 2 DAYS
  QUALIFY row_number() OVER (PARTITION BY w.d, order_id ORDER BY extracted_at DESC) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
a AS (SELECT d AS delivery_date, count(*) AS n, 100.0 * count_if(actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered) / count(*) AS pct
  FROM p WHERE actual_delivery = d GROUP BY d),
b AS (SELECT actual_delivery AS delivery_date, count(*) AS n, 100.0 * count_if(actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered) / count(*) AS pct
  FROM l WHERE actual_delivery IS NOT NULL GROUP BY ALL)
SELECT delivery_date, COALESCE(a.n, 0) AS published_deliveries, COALESCE(a.pct, 0)::DOUBLE AS published_otif_pct,
       COALESCE(b.n, 0) AS deliveries, COALESCE(b.pct, 0)::DOUBLE AS otif_pct
FROM a FULL JOIN b USING (delivery_date)
