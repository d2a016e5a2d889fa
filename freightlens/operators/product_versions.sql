-- Product versions after a first extract (rows updated before October 2025) and a second one; keys are left out.
WITH extracts AS (
  SELECT * REPLACE (COALESCE(is_cold_chain, false) AS is_cold_chain), updated_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS later
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id, later ORDER BY updated_at DESC) = 1),
pairs AS (
  SELECT a, b, b.product_id IS NOT NULL AND (a.product_id IS NULL OR ROW(a.sku, a.name, a.category, a.brand, a.unit_of_measure, a.is_cold_chain)
         IS DISTINCT FROM ROW(b.sku, b.name, b.category, b.brand, b.unit_of_measure, b.is_cold_chain)) AS opens
  FROM (SELECT * FROM extracts WHERE NOT later) a FULL JOIN (SELECT * FROM extracts WHERE later) b ON a.product_id = b.product_id)
SELECT a.product_id AS product_id, a.sku AS sku, a.name AS name, a.category AS category, a.brand AS brand, a.unit_of_measure AS unit_of_measure,
       a.is_cold_chain AS is_cold_chain, TIMESTAMP '2025-10-01 00:00:00' AS effective_from,
       CASE WHEN opens THEN TIMESTAMP '2026-07-01 00:00:00' END AS effective_to, NOT opens AS is_current
FROM pairs WHERE a.product_id IS NOT NULL
UNION ALL
SELECT b.product_id, b.sku, b.name, b.category, b.brand, b.unit_of_measure, b.is_cold_chain, TIMESTAMP '2026-07-01 00:00:00', NULL, true
FROM pairs WHERE opens
