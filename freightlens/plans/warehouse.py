"""Star-schema jobs: dimensions, facts, the star join and shipment performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import dimensions as dims
from freightlens.operators import facts, quality, shipments, weather
from freightlens.operators.asof import with_latest
from freightlens.operators.conform import latest_valid_orders
from freightlens.operators.demand import latest_postal_codes
from freightlens.operators.duplicates import supplier_duplicates as find_supplier_duplicates
from freightlens.sources.tables import read_table

EFFECTIVE_AT = dims.DEFAULT_EFFECTIVE_AT


def _suppliers(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return dims.supplier_incoming(read_table(spark, base, "supplier_master")), read_table(spark, base, "supplier_versions")


def scd2_new_records(spark: SparkSession, base: str, effective_at: str = EFFECTIVE_AT) -> DataFrame:
    """Incoming suppliers that are new or changed, as open versions."""
    incoming, dimension = _suppliers(spark, base)
    return dims.scd2_new_records(incoming, dimension, effective_at)


def scd2_expiring_records(spark: SparkSession, base: str, effective_at: str = EFFECTIVE_AT) -> DataFrame:
    """Current versions of changed suppliers, closed at ``effective_at``."""
    incoming, dimension = _suppliers(spark, base)
    return dims.scd2_expiring_records(incoming, dimension, effective_at)


def scd2_unchanged_records(spark: SparkSession, base: str) -> DataFrame:
    """Incoming suppliers identical to their current version."""
    incoming, dimension = _suppliers(spark, base)
    return dims.scd2_unchanged_records(incoming, dimension)


def scd2_apply(spark: SparkSession, base: str, effective_at: str = EFFECTIVE_AT) -> DataFrame:
    """The next supplier dimension, history kept."""
    incoming, dimension = _suppliers(spark, base)
    return dims.scd2_apply(incoming, dimension, effective_at)


def scd2_history_replay(spark: SparkSession, base: str) -> DataFrame:
    """Supplier history rebuilt by applying each day's changes in order."""
    return dims.scd2_history_replay(read_table(spark, base, "supplier_master"), read_table(spark, base, "supplier_versions"))


def scd2_initial_load(spark: SparkSession, base: str, effective_at: str = EFFECTIVE_AT) -> DataFrame:
    """First load of the product dimension."""
    return dims.product_initial_load(read_table(spark, base, "product_catalog"), effective_at)


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """The carrier dimension, its hashed key checked for uniqueness."""
    carriers = dims.carrier_dimension(read_table(spark, base, "carrier_list"))
    dims.assert_unique(carriers, ["carrier_sk"], "carrier dimension")
    return carriers


def warehouse_dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse versions built from the warehouse master's registrations."""
    return dims.warehouse_dimension_history(read_table(spark, base, "warehouse_sites"))


def _fact_orders(spark: SparkSession, base: str, orders: DataFrame | None = None) -> DataFrame:
    orders = orders if orders is not None else latest_valid_orders(read_table(spark, base, "order_feed"))
    return facts.fact_order_build(
        orders,
        read_table(spark, base, "supplier_versions"),
        dims.warehouse_dimension_history(read_table(spark, base, "warehouse_sites")),
        dims.product_initial_load(read_table(spark, base, "product_catalog")),
    )


def fact_order_build(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid orders with point-in-time dimension keys."""
    return _fact_orders(spark, base)


def _state(spark: SparkSession, base: str, since=None) -> DataFrame:
    state, _ = shipments.shipment_state(read_table(spark, base, "shipment_extract"), since)
    return state


def _fact_shipments(spark: SparkSession, base: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    return facts.fact_shipment_build(
        _state(spark, base),
        dims.carrier_dimension(read_table(spark, base, "carrier_list")),
        dims.warehouse_dimension_history(read_table(spark, base, "warehouse_sites")),
        latest_valid_orders(read_table(spark, base, "order_feed")),
        extra_columns,
    )


def fact_shipment_build(spark: SparkSession, base: str) -> DataFrame:
    """Shipment facts with carrier and origin keys and delivery flags."""
    return _fact_shipments(spark, base)


def fact_weather_build(spark: SparkSession, base: str) -> DataFrame:
    """Weather fact rows with stable keys and decimal metrics."""
    return facts.fact_weather_build(weather.weather_json_flatten(read_table(spark, base, "weather_responses")))


def star_join(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry facts joined through shipment and order to carrier, origin and product."""
    telemetry = facts.fact_telemetry_build(read_table(spark, base, "sensor_readings"))
    products = dims.latest_by(read_table(spark, base, "product_catalog"), "product_id", "updated_at")
    orders = latest_valid_orders(read_table(spark, base, "order_feed"))
    return facts.star_join(telemetry, _state(spark, base), orders, products)


def incremental_shipment_extract(spark: SparkSession, base: str, since: str = "2026-04-01 00:00:00") -> DataFrame:
    """Latest state per shipment among rows changed since the watermark."""
    return shipments.incremental_shipment_extract(read_table(spark, base, "shipment_extract"), since)


def carrier_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier: shipments, deliveries, on-time share and mean transit days."""
    return shipments.carrier_performance(_state(spark, base))


def lane_performance(spark: SparkSession, base: str) -> DataFrame:
    """Lane KPIs over the shipment facts; the lane uses the shipment's trimmed origin."""
    return shipments.lane_performance(_fact_shipments(spark, base, ("origin_warehouse",)))


def weather_delay_impact(spark: SparkSession, base: str) -> DataFrame:
    """On-time rate of delivered shipments by rain at the origin on the ship day."""
    daily = weather.weather_daily_summary(weather.weather_json_flatten(read_table(spark, base, "weather_responses")))
    return shipments.weather_delay_impact(_state(spark, base), latest_postal_codes(read_table(spark, base, "warehouse_sites")), daily)


def dq_key_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Orphan-key gate over the order and shipment facts."""
    fo = _fact_orders(spark, base)
    sup = read_table(spark, base, "supplier_versions")
    wh = dims.warehouse_dimension_history(read_table(spark, base, "warehouse_sites"))
    pr = dims.product_initial_load(read_table(spark, base, "product_catalog"))
    ca = dims.carrier_dimension(read_table(spark, base, "carrier_list"))
    order_gates = quality.key_resolutions(fo, [
        ("supplier_sk", sup, "supplier_sk", "fact_order.supplier_sk"),
        ("warehouse_sk", wh, "warehouse_sk", "fact_order.warehouse_sk"),
        ("product_sk", pr, "product_sk", "fact_order.product_sk"),
    ])
    # The in-full flag, which needs all orders, is no key: the gate goes without it.
    shipment_gates = quality.key_resolutions(facts.shipment_keys(_state(spark, base), ca, wh), [
        ("carrier_sk", ca, "carrier_sk", "fact_shipment.carrier_sk"),
        ("origin_warehouse_sk", wh, "warehouse_sk", "fact_shipment.origin_warehouse_sk"),
    ])
    return order_gates.unionByName(shipment_gates)


def carrier_sla_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Late deliveries per carrier and delivery month, against the transit days of the carrier's SLA tier."""
    state, _ = shipments.shipment_state(read_table(spark, base, "shipment_extract"))
    carriers = dims.carrier_dimension(read_table(spark, base, "carrier_list"))
    return shipments.carrier_sla_breaches(state, carriers, read_table(spark, base, "sla_tier_days"))


def order_shipment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Missing counterparts and differing dates or warehouses between the order feed and the shipments."""
    return shipments.order_shipment_reconciliation(latest_valid_orders(read_table(spark, base, "order_feed")), _state(spark, base))


def shipment_departure_weather(spark: SparkSession, base: str, max_age_hours: int = 24) -> DataFrame:
    """Every shipment with the latest weather at its origin before it left, if that is recent enough."""
    postal_codes = latest_postal_codes(read_table(spark, base, "warehouse_sites")).withColumnRenamed("warehouse_id", "origin_warehouse")
    left = _state(spark, base).select("shipment_id", "origin_warehouse", "shipped_at").join(postal_codes, "origin_warehouse", "left")
    snapshots = weather.weather_json_flatten(read_table(spark, base, "weather_responses")).withColumnRenamed("location_id", "warehouse_postal_code")
    found = with_latest(left, "shipped_at", snapshots, "timestamp", "warehouse_postal_code", max_age_hours * 3600)
    return found.select("shipment_id", "origin_warehouse", "shipped_at", F.col("state.timestamp").alias("weather_at"),
                        "state.condition", "state.temp_c", "state.precip_mm", "state.wind_kmh")


def supplier_duplicates(spark: SparkSession, base: str, max_edits: int = 1) -> DataFrame:
    """Suppliers registered under several ids with nearly the same name, in groups to be merged."""
    return find_supplier_duplicates(read_table(spark, base, "supplier_master"), max_edits)
