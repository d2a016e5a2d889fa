-- The operations report: four KPIs, window rows, breach count and feature rows.
WITH k AS (
  SELECT COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered) / NULLIF(count_if(actual_delivery IS NOT NULL), 0), 0.0) AS otif_pct,
         COALESCE(100.0::DOUBLE * COALESCE(sum(quantity_shipped), 0) / NULLIF(sum(quantity_ordered), 0), 0.0) AS fill_rate_pct,
         CASE WHEN count_if(actual_delivery IS NOT NULL) = 0 THEN 0.0 ELSE avg(CASE WHEN actual_delivery IS NOT NULL THEN actual_delivery - order_date END) END AS avg_lead_time_days,
         COALESCE(100.0::DOUBLE * count_if(quantity_shipped < quantity_ordered) / NULLIF(count(*), 0), 0.0) AS backorder_rate_pct
  FROM order_feed),
w AS (SELECT device_id, (epoch_us(timestamp) // 300000000) AS b FROM sensor_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
windows AS (SELECT sum(max_b - min_b + 1) AS n FROM (SELECT device_id, min(b) AS min_b, max(b) AS max_b FROM w GROUP BY device_id)),
breaches AS (SELECT count_if(NOT isnan(temperature_c) AND (temperature_c < 2.0 OR temperature_c > 8.0)) AS n FROM sensor_readings),
features AS (SELECT count(*) AS n FROM (SELECT DISTINCT order_date, product_id FROM order_feed WHERE order_date IS NOT NULL AND product_id IS NOT NULL))
SELECT 'otif_pct' AS metric, otif_pct AS value FROM k
UNION ALL SELECT 'fill_rate_pct', fill_rate_pct FROM k
UNION ALL SELECT 'avg_lead_time_days', avg_lead_time_days FROM k
UNION ALL SELECT 'backorder_rate_pct', backorder_rate_pct FROM k
UNION ALL SELECT 'window_rows', n::DOUBLE FROM windows
UNION ALL SELECT 'breach_count', n::DOUBLE FROM breaches
UNION ALL SELECT 'feature_rows', n::DOUBLE FROM features
