-- Calendar features of the distinct order dates.
SELECT d AS date, (isodow(d) - 1)::INTEGER AS dow, month(d)::INTEGER AS month, (CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend, quarter(d)::INTEGER AS quarter
FROM (SELECT DISTINCT order_date AS d FROM order_feed WHERE order_date IS NOT NULL)
