-- Incoming suppliers with defaults, checked for required fields.
SELECT supplier_id, name, country, city, COALESCE(quality_tier, 'STANDARD') AS quality_tier,
       COALESCE(contract_terms_days, 30) AS contract_terms_days, updated_at, source_system,
       len(errors) = 0 AS is_valid, errors
FROM (SELECT *, list_filter([CASE WHEN country IS NULL THEN 'country' END, CASE WHEN name IS NULL THEN 'name' END,
                             CASE WHEN supplier_id IS NULL THEN 'supplier_id' END], lambda x: x IS NOT NULL) AS errors
      FROM supplier_master)
