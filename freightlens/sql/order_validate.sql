-- Orders trimmed, defaulted and checked against the order model.
WITH t AS (
  SELECT trim(order_id, ' ' || chr(9)) AS order_id, trim(customer_id, ' ' || chr(9)) AS customer_id,
         trim(supplier_id, ' ' || chr(9)) AS supplier_id, trim(warehouse_id, ' ' || chr(9)) AS warehouse_id,
         trim(product_id, ' ' || chr(9)) AS product_id, quantity_ordered, quantity_shipped, unit_price,
         COALESCE(trim(currency, ' ' || chr(9)), 'USD') AS currency, order_date, requested_delivery, actual_delivery,
         COALESCE(trim(status, ' ' || chr(9)), 'PENDING') AS status, trim(source_system, ' ' || chr(9)) AS source_system,
         extracted_at
  FROM order_feed),
e AS (
  SELECT *, list_filter([
      CASE WHEN length(currency) > 3 THEN 'currency' END,
      CASE WHEN customer_id IS NULL OR customer_id = '' OR length(customer_id) > 64 THEN 'customer_id' END,
      CASE WHEN extracted_at IS NULL THEN 'extracted_at' END,
      CASE WHEN order_date IS NULL THEN 'order_date' END,
      CASE WHEN order_id IS NULL OR order_id = '' OR length(order_id) > 64 THEN 'order_id' END,
      CASE WHEN product_id IS NULL OR product_id = '' OR length(product_id) > 64 THEN 'product_id' END,
      CASE WHEN quantity_ordered IS NULL OR quantity_ordered < 1 THEN 'quantity_ordered' END,
      CASE WHEN quantity_shipped IS NULL OR quantity_shipped < 0 THEN 'quantity_shipped' END,
      CASE WHEN requested_delivery IS NULL THEN 'requested_delivery' END,
      CASE WHEN source_system IS NULL OR source_system = '' THEN 'source_system' END,
      CASE WHEN status NOT IN ('PENDING', 'CONFIRMED', 'PICKING', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'status' END,
      CASE WHEN supplier_id IS NULL OR supplier_id = '' OR length(supplier_id) > 64 THEN 'supplier_id' END,
      CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'unit_price' END,
      CASE WHEN warehouse_id IS NULL OR warehouse_id = '' OR length(warehouse_id) > 64 THEN 'warehouse_id' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM t)
SELECT * EXCLUDE (errors), len(errors) = 0 AS is_valid, errors FROM e
