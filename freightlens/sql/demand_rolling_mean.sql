-- Rolling mean of the previous 7, 14 and 30 demand rows.
SELECT product_id, demand_date, quantity, CASE WHEN count(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_7,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_14,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_30 FROM (SELECT order_date AS demand_date, product_id, sum(quantity_ordered)::BIGINT AS quantity FROM order_feed WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) WINDOW w AS (PARTITION BY product_id ORDER BY demand_date)
