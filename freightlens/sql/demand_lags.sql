-- Lagged daily demand per product.
SELECT product_id, demand_date, quantity, lag(quantity, 1) OVER w AS qty_lag_1, lag(quantity, 7) OVER w AS qty_lag_7, lag(quantity, 14) OVER w AS qty_lag_14, lag(quantity, 30) OVER w AS qty_lag_30 FROM (SELECT order_date AS demand_date, product_id, sum(quantity_ordered)::BIGINT AS quantity FROM order_feed WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) WINDOW w AS (PARTITION BY product_id ORDER BY demand_date)
