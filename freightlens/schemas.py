"""Explicit schemas for every source extract and every star-schema table.

Nothing is ever inferred: readers pass these schemas, and writers conform
rows to the star-schema types before they land.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Source extracts, as the loads receive them.
ORDER_FEED = (
    "order_id STRING, customer_id STRING, supplier_id STRING, warehouse_id STRING, product_id STRING, "
    "quantity_ordered BIGINT, quantity_shipped BIGINT, unit_price DECIMAL(18,4), currency STRING, "
    "order_date DATE, requested_delivery DATE, actual_delivery DATE, status STRING, "
    "source_system STRING, extracted_at TIMESTAMP"
)
ERP_ORDER_EXTRACT = (
    "vbeln STRING, kunnr STRING, lifnr STRING, werks STRING, matnr STRING, kwmeng DECIMAL(15,3), "
    "lmeng DECIMAL(15,3), netpr DECIMAL(11,2), waers STRING, erdat DATE, edatu DATE"
)
SHIPMENT_EXTRACT = (
    "shipment_id STRING, order_id STRING, carrier_id STRING, tracking_number STRING, "
    "origin_warehouse STRING, destination_zip STRING, weight_kg DECIMAL(18,4), shipped_at TIMESTAMP, "
    "expected_delivery DATE, actual_delivery DATE, is_on_time BOOLEAN, is_in_full BOOLEAN, "
    "source_system STRING, extracted_at TIMESTAMP, last_updated TIMESTAMP"
)
SENSOR_READINGS = (
    "device_id STRING, shipment_id STRING, timestamp TIMESTAMP, temperature_c DOUBLE, "
    "humidity_pct DOUBLE, latitude DOUBLE, longitude DOUBLE, shock_g DOUBLE, battery_pct DOUBLE"
)
TELEMETRY_MESSAGES = "topic STRING, payload BINARY, received_at TIMESTAMP"
WEATHER_RESPONSES = "location_id STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
SUPPLIER_VERSIONS = (
    "supplier_sk BIGINT, supplier_id STRING, name STRING, country STRING, city STRING, "
    "quality_tier STRING, contract_terms_days BIGINT, effective_from TIMESTAMP_NTZ, "
    "effective_to TIMESTAMP_NTZ, is_current BOOLEAN"
)
SUPPLIER_MASTER = (
    "supplier_id STRING, name STRING, country STRING, city STRING, quality_tier STRING, "
    "contract_terms_days BIGINT, updated_at TIMESTAMP, source_system STRING"
)
PRODUCT_CATALOG = (
    "product_id STRING, sku STRING, name STRING, category STRING, brand STRING, "
    "unit_of_measure STRING, is_cold_chain BOOLEAN, updated_at TIMESTAMP"
)
WAREHOUSE_SITES = (
    "warehouse_id STRING, name STRING, country STRING, city STRING, postal_code STRING, "
    "lat DECIMAL(9,6), lon DECIMAL(9,6), capacity_units BIGINT, updated_at TIMESTAMP"
)
CARRIER_LIST = "carrier_id STRING, name STRING, sla_tier STRING, updated_at TIMESTAMP"

TRACKER_STATUS = "device_id STRING, reported_at TIMESTAMP, shipment_id STRING, battery_pct DOUBLE"
SLA_TIER_DAYS = "sla_tier STRING, max_transit_days BIGINT"
TEMPERATURE_RANGES = "category STRING, min_temp_c DECIMAL(5,2), max_temp_c DECIMAL(5,2)"
ERP_DELIVERY_EXTRACT = (
    "vbeln STRING, vgbel STRING, lfimg DECIMAL(15,3), wbsta STRING, wadat_ist DATE, podat DATE, changed_at TIMESTAMP"
)

SOURCES: dict[str, str] = {
    "order_feed": ORDER_FEED,
    "erp_order_extract": ERP_ORDER_EXTRACT,
    "shipment_extract": SHIPMENT_EXTRACT,
    "sensor_readings": SENSOR_READINGS,
    "telemetry_messages": TELEMETRY_MESSAGES,
    "weather_responses": WEATHER_RESPONSES,
    "supplier_versions": SUPPLIER_VERSIONS,
    "supplier_master": SUPPLIER_MASTER,
    "product_catalog": PRODUCT_CATALOG,
    "warehouse_sites": WAREHOUSE_SITES,
    "carrier_list": CARRIER_LIST,
    "tracker_status": TRACKER_STATUS,
    "sla_tier_days": SLA_TIER_DAYS,
    "temperature_ranges": TEMPERATURE_RANGES,
    "erp_delivery_extract": ERP_DELIVERY_EXTRACT,
}

# Typed records produced by the decoders.
TELEMETRY_READING = (
    "device_id STRING, shipment_id STRING, timestamp TIMESTAMP, temperature_c DOUBLE, "
    "humidity_pct DOUBLE, latitude DOUBLE, longitude DOUBLE, shock_g DOUBLE, battery_pct DOUBLE"
)
WEATHER_SNAPSHOT = (
    "location_id STRING, timestamp TIMESTAMP, temp_c DOUBLE, humidity_pct DOUBLE, wind_kmh DOUBLE, "
    "condition STRING, precip_mm DOUBLE"
)

# The star schema: five dimensions and four facts.
SCD2_COLUMNS = "effective_from TIMESTAMP_NTZ NOT NULL, effective_to TIMESTAMP_NTZ, is_current BOOLEAN NOT NULL"
STAR_SCHEMA_DDL: dict[str, str] = {
    "dim_supplier": (
        "supplier_sk BIGINT NOT NULL, supplier_id STRING NOT NULL, name STRING, country STRING, city STRING, "
        "quality_tier STRING, contract_terms_days BIGINT, " + SCD2_COLUMNS
    ),
    "dim_warehouse": (
        "warehouse_sk BIGINT NOT NULL, warehouse_id STRING NOT NULL, name STRING, country STRING, city STRING, "
        "postal_code STRING, lat DECIMAL(9,6), lon DECIMAL(9,6), capacity_units BIGINT, " + SCD2_COLUMNS
    ),
    "dim_product": (
        "product_sk BIGINT NOT NULL, product_id STRING NOT NULL, sku STRING, name STRING, category STRING, "
        "brand STRING, unit_of_measure STRING, is_cold_chain BOOLEAN, " + SCD2_COLUMNS
    ),
    "dim_carrier": "carrier_sk BIGINT NOT NULL, carrier_id STRING NOT NULL, name STRING, sla_tier STRING",
    "dim_time": (
        "date_key DATE NOT NULL, year BIGINT, quarter BIGINT, month BIGINT, day BIGINT, day_of_week BIGINT, "
        "is_weekend BOOLEAN, is_holiday BOOLEAN"
    ),
    "fact_order": (
        "order_id STRING NOT NULL, supplier_sk BIGINT, warehouse_sk BIGINT, product_sk BIGINT, "
        "order_date_key DATE, requested_delivery_key DATE, actual_delivery_key DATE, quantity_ordered BIGINT, "
        "quantity_shipped BIGINT, unit_price DECIMAL(18,4), currency STRING, status STRING, "
        "source_system STRING, loaded_at TIMESTAMP"
    ),
    "fact_shipment": (
        "shipment_id STRING NOT NULL, order_id STRING, carrier_sk BIGINT, origin_warehouse_sk BIGINT, "
        "destination_zip STRING, shipped_at TIMESTAMP, expected_delivery_key DATE, actual_delivery_key DATE, "
        "is_on_time BOOLEAN, is_in_full BOOLEAN, weight_kg DECIMAL(18,4), source_system STRING"
    ),
    "fact_telemetry": (
        "reading_id STRING NOT NULL, device_id STRING, shipment_id STRING, reading_timestamp TIMESTAMP, "
        "temperature_c DECIMAL(7,3), humidity_pct DECIMAL(5,2), latitude DECIMAL(9,6), longitude DECIMAL(9,6), "
        "shock_g DECIMAL(5,2), battery_pct DECIMAL(5,2), is_cold_chain_breach BOOLEAN"
    ),
    "fact_weather": (
        "weather_id STRING NOT NULL, location_id STRING, snapshot_timestamp TIMESTAMP, temp_c DECIMAL(7,3), "
        "humidity_pct DECIMAL(5,2), wind_kmh DECIMAL(5,2), precip_mm DECIMAL(5,2), condition STRING"
    ),
}

# Column defaults the star-schema writes fill in when a value is missing.
STAR_SCHEMA_DEFAULTS: dict[str, dict[str, str]] = {
    "dim_supplier": {"quality_tier": "'STANDARD'", "contract_terms_days": "30", "is_current": "true"},
    "dim_warehouse": {"is_current": "true"},
    "dim_product": {"is_cold_chain": "false", "is_current": "true"},
    "fact_order": {"currency": "'USD'", "status": "'PENDING'"},
}


def star_schema(table: str) -> T.StructType:
    """The Spark type of a star-schema table, NOT NULL markers included (needs a session)."""
    return T.StructType.fromDDL(STAR_SCHEMA_DDL[table])
