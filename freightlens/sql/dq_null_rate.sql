-- Null-rate gate over the critical order columns.
WITH n AS (SELECT count(*) AS total,
  count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
  count_if(supplier_id IS NULL) AS supplier_id, count_if(warehouse_id IS NULL) AS warehouse_id,
  count_if(product_id IS NULL) AS product_id, count_if(quantity_ordered IS NULL) AS quantity_ordered,
  count_if(quantity_shipped IS NULL) AS quantity_shipped, count_if(unit_price IS NULL) AS unit_price,
  count_if(order_date IS NULL) AS order_date, count_if(requested_delivery IS NULL) AS requested_delivery,
  count_if(source_system IS NULL) AS source_system, count_if(extracted_at IS NULL) AS extracted_at
  FROM order_feed),
u AS (UNPIVOT (SELECT * EXCLUDE (total), total AS _total FROM n) ON COLUMNS(* EXCLUDE (_total)) INTO NAME subject VALUE nulls)
SELECT 'null_rate' AS "check", subject, nulls::DOUBLE / NULLIF(_total, 0) AS observed,
       COALESCE(nulls::DOUBLE / NULLIF(_total, 0) < 0.01, false) AS passed
FROM u
