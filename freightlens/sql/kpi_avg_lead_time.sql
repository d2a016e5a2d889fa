-- Mean lead time in days over delivered orders.
SELECT avg_lead_time_days FROM (SELECT COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered) / NULLIF(count_if(actual_delivery IS NOT NULL), 0), 0.0) AS otif_pct,
  COALESCE(100.0::DOUBLE * COALESCE(sum(quantity_shipped), 0) / NULLIF(sum(quantity_ordered), 0), 0.0) AS fill_rate_pct,
  CASE WHEN count_if(actual_delivery IS NOT NULL) = 0 THEN 0.0 ELSE avg(CASE WHEN actual_delivery IS NOT NULL THEN actual_delivery - order_date END) END AS avg_lead_time_days,
  COALESCE(100.0::DOUBLE * count_if(quantity_shipped < quantity_ordered) / NULLIF(count(*), 0), 0.0) AS backorder_rate_pct FROM order_feed)
