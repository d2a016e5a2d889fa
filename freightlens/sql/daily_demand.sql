-- Ordered quantity per product and day.
SELECT order_date AS demand_date, product_id, sum(quantity_ordered)::BIGINT AS quantity FROM order_feed WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
