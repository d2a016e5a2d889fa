-- Current versions of changed suppliers, closed at the change time.
WITH i AS (SELECT * FROM supplier_master QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY updated_at DESC) = 1),
c AS (SELECT * FROM supplier_versions WHERE is_current),
k AS (SELECT i.supplier_id,
             count(c.supplier_id) = 0 AS is_new,
             bool_or(c.supplier_id IS NOT NULL AND NOT (i.name IS NOT DISTINCT FROM c.name AND i.country IS NOT DISTINCT FROM c.country
                     AND i.city IS NOT DISTINCT FROM c.city AND i.quality_tier IS NOT DISTINCT FROM c.quality_tier)) AS differs
      FROM i LEFT JOIN c USING (supplier_id) GROUP BY i.supplier_id)
SELECT c.supplier_sk, c.supplier_id, c.name, c.country, c.city, c.quality_tier, c.contract_terms_days, c.effective_from,
       TIMESTAMP '2026-07-01 00:00:00' AS effective_to, false AS is_current
FROM c JOIN k USING (supplier_id) WHERE NOT k.is_new AND k.differs
