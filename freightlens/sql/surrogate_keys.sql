-- The carrier dimension with hashed keys.
SELECT ('0x' || substr(md5(carrier_id), 1, 15))::BIGINT AS carrier_sk, carrier_id, name, sla_tier FROM carrier_list
QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY updated_at DESC) = 1
