-- Latest state per shipment among rows changed since the watermark.
SELECT * FROM shipment_extract WHERE last_updated >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_updated DESC, extracted_at DESC) = 1
