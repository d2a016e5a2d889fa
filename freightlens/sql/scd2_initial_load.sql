-- First load of the product dimension.
SELECT ('0x' || substr(md5(product_id || '|' || epoch_us(TIMESTAMP '2026-07-01 00:00:00')::VARCHAR), 1, 15))::BIGINT AS product_sk, product_id, sku, name, category, brand,
       unit_of_measure, COALESCE(is_cold_chain, false) AS is_cold_chain, TIMESTAMP '2026-07-01 00:00:00' AS effective_from,
       NULL::TIMESTAMP AS effective_to, true AS is_current
FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
