"""Fact tables of the star schema and the star join across them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_instant, utc_wall_clock
from freightlens.functions.keys import row_key
from freightlens.functions.numeric import to_decimal
from freightlens.operators.dimensions import point_in_time_segments, resolve_key
from freightlens.operators.telemetry import breach_condition, distinct_readings

TELEMETRY_DECIMALS = {
    "temperature_c": (7, 3), "humidity_pct": (5, 2), "latitude": (9, 6),
    "longitude": (9, 6), "shock_g": (5, 2), "battery_pct": (5, 2),
}
WEATHER_DECIMALS = {"temp_c": (7, 3), "humidity_pct": (5, 2), "wind_kmh": (5, 2), "precip_mm": (5, 2)}
FACT_ORDER_COLUMNS = [
    "order_id", "supplier_sk", "warehouse_sk", "product_sk", "order_date_key", "requested_delivery_key",
    "actual_delivery_key", "quantity_ordered", "quantity_shipped", "unit_price", "currency", "status",
    "source_system", "loaded_at",
]
FACT_SHIPMENT_COLUMNS = [
    "shipment_id", "order_id", "carrier_sk", "origin_warehouse_sk", "destination_zip", "shipped_at",
    "expected_delivery_key", "actual_delivery_key", "is_on_time", "is_in_full", "weight_kg", "source_system",
]


def fact_order_build(orders: DataFrame, suppliers: DataFrame, warehouses: DataFrame, products: DataFrame,
                     loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """Order facts with supplier, warehouse and product keys as of the order date.

    ``orders`` are the latest valid order states.  Each dimension is first
    cut into non-overlapping validity segments, so each key resolves with
    one left join and at most one match per order.
    """
    at = F.col("order_date").cast("timestamp_ntz")
    out = resolve_key(orders, point_in_time_segments(suppliers, "supplier_id", "supplier_sk"), "supplier_id", "supplier_id", at, "supplier_sk")
    out = resolve_key(out, point_in_time_segments(warehouses, "warehouse_id", "warehouse_sk", may_overlap=False),
                      "warehouse_id", "warehouse_id", at, "warehouse_sk")
    out = resolve_key(out, point_in_time_segments(products, "product_id", "product_sk", may_overlap=False),
                      "product_id", "product_id", at, "product_sk")
    stamp = F.current_timestamp() if loaded_at is None else utc_instant(loaded_at)
    return out.select(
        "order_id", "supplier_sk", "warehouse_sk", "product_sk",
        F.col("order_date").alias("order_date_key"),
        F.col("requested_delivery").alias("requested_delivery_key"),
        F.col("actual_delivery").alias("actual_delivery_key"),
        "quantity_ordered", "quantity_shipped", "unit_price", "currency", "status", "source_system",
        stamp.alias("loaded_at"),
    )


def shipment_keys(state: DataFrame, carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The shipments with carrier_sk and, as of shipping, origin_warehouse_sk."""
    with_carrier = state.join(carriers.select("carrier_id", "carrier_sk"), "carrier_id", "left")
    return resolve_key(
        with_carrier, point_in_time_segments(warehouses, "warehouse_id", "warehouse_sk", may_overlap=False),
        "origin_warehouse", "warehouse_id", utc_wall_clock("shipped_at"), "warehouse_sk",
    ).withColumnRenamed("warehouse_sk", "origin_warehouse_sk")


def fact_shipment_build(state: DataFrame, carriers: DataFrame, warehouses: DataFrame, fact_orders: DataFrame,
                        extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Shipment facts: carrier and origin keys, delivery date keys, on-time and in-full flags.

    ``is_in_full`` is the shipment's own latest flag when set, else whether
    its order shipped in full; null when the order has no fact row.
    ``extra_columns`` of the state ride along for reports grouped on them.
    """
    orders = fact_orders.select(
        F.col("order_id").alias("_oid"), (F.col("quantity_shipped") >= F.col("quantity_ordered")).alias("_order_in_full")
    )
    joined = shipment_keys(state, carriers, warehouses).join(orders, F.col("order_id") == F.col("_oid"), "left")
    return joined.select(
        "shipment_id", "order_id", "carrier_sk", "origin_warehouse_sk", "destination_zip", "shipped_at",
        F.col("expected_delivery").alias("expected_delivery_key"),
        F.col("actual_delivery").alias("actual_delivery_key"),
        "is_on_time",
        F.coalesce(F.col("is_in_full"), F.col("_order_in_full")).alias("is_in_full"),
        "weight_kg", "source_system", *extra_columns,
    )


def telemetry_facts(readings: DataFrame) -> DataFrame:
    """Typed telemetry fact rows from readings already unique per (device_id, timestamp)."""
    return readings.select(
        row_key("device_id", F.unix_micros("timestamp")).alias("reading_id"),
        "device_id", "shipment_id",
        F.col("timestamp").alias("reading_timestamp"),
        *[to_decimal(F.col(c), p, s).alias(c) for c, (p, s) in TELEMETRY_DECIMALS.items()],
        breach_condition(F.col("temperature_c")).alias("is_cold_chain_breach"),
    )


def fact_telemetry_build(readings: DataFrame) -> DataFrame:
    """One telemetry fact per distinct (device_id, timestamp), with a stable ``reading_id``."""
    return telemetry_facts(distinct_readings(readings))


def fact_weather_build(snapshots: DataFrame) -> DataFrame:
    """Weather facts, one per (location_id, timestamp), with a stable ``weather_id``."""
    one = snapshots.dropDuplicates(["location_id", "timestamp"])
    return one.select(
        row_key("location_id", F.unix_micros("timestamp")).alias("weather_id"),
        "location_id",
        F.col("timestamp").alias("snapshot_timestamp"),
        *[to_decimal(F.col(c), p, s).alias(c) for c, (p, s) in WEATHER_DECIMALS.items()],
        "condition",
    )


def left_join_keyed(left: DataFrame, right: DataFrame, key: str, spread: list[str]) -> DataFrame:
    """Left equi-join on ``key`` that keeps a hot null-key group from landing in one task.

    Null keys never match, yet they would all hash to one shuffle partition
    (a gateway's readings carry no shipment).  Each null is replaced by a
    salt spread over ``spread`` columns for the shuffle, and the join
    condition still requires a non-null key, so nothing new matches.
    """
    salt = F.concat(F.lit("~null~"), F.xxhash64(*spread).cast("string"))
    lhs = left.withColumn("_jk", F.coalesce(F.col(key), salt))
    rhs = right.select(F.col(key).alias("_rk"), *[F.col(c) for c in right.columns if c != key])
    joined = lhs.join(rhs, (F.col("_jk") == F.col("_rk")) & F.col(key).isNotNull(), "left")
    return joined.drop("_jk", "_rk")


def star_join(telemetry: DataFrame, shipments: DataFrame, fact_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each telemetry fact with its shipment, order, carrier, origin and product context.

    Left equi-joins along the schema's relationships (reading → shipment →
    order → product); null keys never match and no reading is dropped or
    repeated, because each right side is unique on its join key.
    """
    s = shipments.select("shipment_id", "order_id", "carrier_id", "origin_warehouse")
    o = fact_orders.select(F.col("order_id"), F.col("product_id"))
    p = products.select("product_id", "category", "is_cold_chain")
    readings = telemetry.select("device_id", "reading_timestamp", "temperature_c", "shipment_id")
    spread = ["device_id", "reading_timestamp"]
    return (
        left_join_keyed(
            left_join_keyed(left_join_keyed(readings, s, "shipment_id", spread), o, "order_id", spread), p, "product_id", spread
        )
        .select("device_id", "reading_timestamp", "temperature_c", "shipment_id", "order_id", "carrier_id",
                "origin_warehouse", "product_id", "category", "is_cold_chain")
    )
