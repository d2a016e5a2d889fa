-- The next supplier dimension, history included.
WITH 
  i AS (SELECT * FROM supplier_master QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY updated_at DESC) = 1),
  c AS (SELECT * FROM supplier_versions WHERE is_current),
  k AS (SELECT i.supplier_id, count(c.supplier_id) = 0 AS is_new,
               bool_or(c.supplier_id IS NOT NULL AND NOT (i.name IS NOT DISTINCT FROM c.name AND i.country IS NOT DISTINCT FROM c.country
                       AND i.city IS NOT DISTINCT FROM c.city AND i.quality_tier IS NOT DISTINCT FROM c.quality_tier)) AS differs
        FROM i LEFT JOIN c USING (supplier_id) GROUP BY i.supplier_id)
SELECT v.supplier_sk, v.supplier_id, v.name, v.country, v.city, v.quality_tier, v.contract_terms_days, v.effective_from,
       CASE WHEN v.is_current AND k.differs AND NOT k.is_new THEN TIMESTAMP '2026-07-01 00:00:00' ELSE v.effective_to END AS effective_to,
       CASE WHEN v.is_current AND k.differs AND NOT k.is_new THEN false ELSE v.is_current END AS is_current
FROM supplier_versions v LEFT JOIN k USING (supplier_id)
UNION ALL
SELECT ('0x' || substr(md5(i.supplier_id || '|' || epoch_us(TIMESTAMP '2026-07-01 00:00:00')::VARCHAR), 1, 15))::BIGINT, i.supplier_id, name, country, city, quality_tier,
       contract_terms_days, TIMESTAMP '2026-07-01 00:00:00', NULL::TIMESTAMP, true
FROM i JOIN k USING (supplier_id) WHERE k.is_new OR k.differs
