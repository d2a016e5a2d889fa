-- Deliveries per carrier and month that took longer than the carrier's SLA tier allows.
WITH shipments AS (SELECT shipment_id, order_id, carrier_id, tracking_number, origin_warehouse, destination_zip, weight_kg, shipped_at,
       expected_delivery, actual_delivery, is_on_time, last_updated FROM (
  SELECT * REPLACE (COALESCE(is_on_time, actual_delivery <= expected_delivery) AS is_on_time) FROM (
    SELECT trim(shipment_id, ' ' || chr(9)) AS shipment_id, trim(order_id, ' ' || chr(9)) AS order_id, trim(carrier_id, ' ' || chr(9)) AS carrier_id,
           trim(tracking_number, ' ' || chr(9)) AS tracking_number, trim(origin_warehouse, ' ' || chr(9)) AS origin_warehouse,
           trim(destination_zip, ' ' || chr(9)) AS destination_zip, weight_kg, shipped_at, expected_delivery, actual_delivery,
           is_on_time, is_in_full, trim(source_system, ' ' || chr(9)) AS source_system, extracted_at, last_updated
    FROM shipment_extract)
  WHERE shipment_id <> '' AND order_id <> '' AND carrier_id <> '' AND origin_warehouse <> '' AND destination_zip <> ''
    AND source_system <> '' AND shipped_at IS NOT NULL AND expected_delivery IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1)),
carriers AS (
  SELECT carrier_id, upper(trim(sla_tier, ' ' || chr(9))) AS sla_tier FROM carrier_list
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY updated_at DESC) = 1)
SELECT s.carrier_id, CAST(date_trunc('month', actual_delivery) AS DATE) AS delivery_month, c.sla_tier, t.max_transit_days,
       count(*) AS deliveries,
       CASE WHEN t.max_transit_days IS NOT NULL
            THEN count(*) FILTER (WHERE actual_delivery - CAST(shipped_at AS DATE) > t.max_transit_days) END AS breaches,
       100.0 * breaches / deliveries AS breach_pct
FROM shipments s LEFT JOIN carriers c USING (carrier_id) LEFT JOIN sla_tier_days t ON t.sla_tier = c.sla_tier
WHERE actual_delivery IS NOT NULL
GROUP BY s.carrier_id, 2, c.sla_tier, t.max_transit_days
