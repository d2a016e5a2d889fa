-- The stored demand feature table.
SELECT product_id, demand_date, quantity, lag(quantity, 1) OVER w AS qty_lag_1, lag(quantity, 7) OVER w AS qty_lag_7, lag(quantity, 14) OVER w AS qty_lag_14, lag(quantity, 30) OVER w AS qty_lag_30, CASE WHEN count(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_7,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN avg(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_14,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN avg(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS qty_rolling_mean_30, CASE WHEN count(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 THEN stddev_samp(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS qty_rolling_std_7,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14 THEN stddev_samp(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS qty_rolling_std_14,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30 THEN stddev_samp(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS qty_rolling_std_30,
  (isodow(demand_date) - 1)::INTEGER AS dow, month(demand_date)::INTEGER AS month,
  (CASE WHEN isodow(demand_date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend, quarter(demand_date)::INTEGER AS quarter,
  (CASE WHEN (((month(demand_date) = 1 AND day(demand_date) = 1) OR (month(demand_date) = 6 AND day(demand_date) = 19 AND year(demand_date) >= 2021) OR (month(demand_date) = 7 AND day(demand_date) = 4) OR (month(demand_date) = 11 AND day(demand_date) = 11) OR (month(demand_date) = 12 AND day(demand_date) = 25))
    OR (isodow(demand_date) = 5 AND ((month((demand_date + 1)) = 1 AND day((demand_date + 1)) = 1) OR (month((demand_date + 1)) = 6 AND day((demand_date + 1)) = 19 AND year((demand_date + 1)) >= 2021) OR (month((demand_date + 1)) = 7 AND day((demand_date + 1)) = 4) OR (month((demand_date + 1)) = 11 AND day((demand_date + 1)) = 11) OR (month((demand_date + 1)) = 12 AND day((demand_date + 1)) = 25)))
    OR (isodow(demand_date) = 1 AND ((month((demand_date - 1)) = 1 AND day((demand_date - 1)) = 1) OR (month((demand_date - 1)) = 6 AND day((demand_date - 1)) = 19 AND year((demand_date - 1)) >= 2021) OR (month((demand_date - 1)) = 7 AND day((demand_date - 1)) = 4) OR (month((demand_date - 1)) = 11 AND day((demand_date - 1)) = 11) OR (month((demand_date - 1)) = 12 AND day((demand_date - 1)) = 25)))
    OR (isodow(demand_date) = 1 AND month(demand_date) IN (1, 2) AND day(demand_date) BETWEEN 15 AND 21)
    OR (isodow(demand_date) = 1 AND month(demand_date) = 5 AND day(demand_date) >= 25)
    OR (isodow(demand_date) = 1 AND month(demand_date) = 9 AND day(demand_date) <= 7)
    OR (isodow(demand_date) = 1 AND month(demand_date) = 10 AND day(demand_date) BETWEEN 8 AND 14)
    OR (isodow(demand_date) = 4 AND month(demand_date) = 11 AND day(demand_date) BETWEEN 22 AND 28)) THEN 1 ELSE 0 END)::INTEGER AS is_holiday
FROM (SELECT order_date AS demand_date, product_id, sum(quantity_ordered)::BIGINT AS quantity FROM order_feed WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) WINDOW w AS (PARTITION BY product_id ORDER BY demand_date)
