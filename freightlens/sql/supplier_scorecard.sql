-- Per-supplier KPIs with the current name and tier.
WITH s AS (SELECT supplier_id, count(*) AS orders, COALESCE(100.0::DOUBLE * count_if(actual_delivery IS NOT NULL AND actual_delivery <= requested_delivery AND quantity_shipped >= quantity_ordered) / NULLIF(count_if(actual_delivery IS NOT NULL), 0), 0.0) AS otif_pct,
  COALESCE(100.0::DOUBLE * COALESCE(sum(quantity_shipped), 0) / NULLIF(sum(quantity_ordered), 0), 0.0) AS fill_rate_pct,
  CASE WHEN count_if(actual_delivery IS NOT NULL) = 0 THEN 0.0 ELSE avg(CASE WHEN actual_delivery IS NOT NULL THEN actual_delivery - order_date END) END AS avg_lead_time_days,
  COALESCE(100.0::DOUBLE * count_if(quantity_shipped < quantity_ordered) / NULLIF(count(*), 0), 0.0) AS backorder_rate_pct FROM order_feed WHERE supplier_id IS NOT NULL GROUP BY supplier_id),
cur AS (SELECT supplier_id, arg_max(name, supplier_sk) AS name, arg_max(quality_tier, supplier_sk) AS quality_tier
        FROM supplier_versions WHERE is_current GROUP BY supplier_id)
SELECT s.supplier_id, cur.name, cur.quality_tier, orders, otif_pct, fill_rate_pct, avg_lead_time_days, backorder_rate_pct
FROM s LEFT JOIN cur USING (supplier_id)
