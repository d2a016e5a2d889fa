-- ERP orders with quantity, date and status from their delivery documents.
WITH m AS (
  SELECT trim(vbeln, ' ' || chr(9)) AS order_id, trim(kunnr, ' ' || chr(9)) AS customer_id,
         trim(lifnr, ' ' || chr(9)) AS supplier_id, trim(werks, ' ' || chr(9)) AS warehouse_id,
         trim(matnr, ' ' || chr(9)) AS product_id, trunc(kwmeng)::BIGINT AS quantity_ordered,
         COALESCE(trunc(lmeng)::BIGINT, 0) AS quantity_shipped, netpr::DECIMAL(18,4) AS unit_price,
         COALESCE(waers, 'USD') AS currency, erdat AS order_date, edatu AS requested_delivery, 'PENDING' AS status
  FROM erp_order_extract WHERE erdat IS NOT NULL),
a AS (
  SELECT * FROM m
  WHERE order_id <> '' AND length(order_id) <= 64 AND customer_id <> '' AND length(customer_id) <= 64
    AND supplier_id <> '' AND length(supplier_id) <= 64 AND warehouse_id <> '' AND length(warehouse_id) <= 64
    AND product_id <> '' AND length(product_id) <= 64 AND quantity_ordered >= 1 AND quantity_shipped >= 0
    AND unit_price >= 0 AND length(currency) <= 3 AND requested_delivery IS NOT NULL),
g AS (
  SELECT order_id, max(struct_pack(customer_id, supplier_id, warehouse_id, product_id, quantity_ordered, quantity_shipped,
                                   unit_price, currency, order_date, requested_delivery, status)) AS r
  FROM a GROUP BY order_id),
d AS (SELECT trim(vgbel, ' ' || chr(9)) AS order_id, * EXCLUDE (vgbel) FROM erp_delivery_extract
      QUALIFY row_number() OVER (PARTITION BY vbeln ORDER BY changed_at DESC) = 1),
s AS (SELECT order_id, count(*) AS deliveries, count(*) FILTER (wbsta = 'C') AS issued, trunc(sum(lfimg) FILTER (wbsta = 'C'))::BIGINT AS shipped,
             CASE WHEN count(podat) = count(*) THEN max(podat) END AS actual_delivery FROM d GROUP BY order_id)
SELECT order_id, r.order_date, r.requested_delivery, r.quantity_ordered, COALESCE(deliveries, 0) AS deliveries, COALESCE(shipped, 0) AS quantity_shipped,
       actual_delivery, CASE WHEN actual_delivery IS NOT NULL THEN 'DELIVERED' WHEN issued > 0 THEN 'SHIPPED' WHEN deliveries > 0 THEN 'PICKING'
                             ELSE 'PENDING' END AS status
FROM g LEFT JOIN s USING (order_id)
