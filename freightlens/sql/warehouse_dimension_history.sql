-- Warehouse versions from re-registrations with changed attributes.
WITH r AS (SELECT DISTINCT ON (warehouse_id, updated_at) * FROM warehouse_sites),
o AS (SELECT *, lag(struct_pack(name, country, city, postal_code, lat, lon, capacity_units)) OVER w AS prev,
             row_number() OVER w AS pos
      FROM r WINDOW w AS (PARTITION BY warehouse_id ORDER BY updated_at)),
v AS (SELECT warehouse_id, name, country, city, postal_code, lat, lon, capacity_units, (updated_at AT TIME ZONE 'UTC') AS effective_from
      FROM o WHERE pos = 1 OR NOT (prev.name IS NOT DISTINCT FROM name AND prev.country IS NOT DISTINCT FROM country
                                  AND prev.city IS NOT DISTINCT FROM city AND prev.postal_code IS NOT DISTINCT FROM postal_code
                                  AND prev.lat IS NOT DISTINCT FROM lat AND prev.lon IS NOT DISTINCT FROM lon
                                  AND prev.capacity_units IS NOT DISTINCT FROM capacity_units))
SELECT ('0x' || substr(md5(warehouse_id || '|' || epoch_us(effective_from)::VARCHAR), 1, 15))::BIGINT AS warehouse_sk, *,
       lead(effective_from) OVER (PARTITION BY warehouse_id ORDER BY effective_from) AS effective_to,
       lead(effective_from) OVER (PARTITION BY warehouse_id ORDER BY effective_from) IS NULL AS is_current
FROM v
