"""Telemetry jobs over the sensor export and the raw message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import messages, shipments, telemetry, tracks
from freightlens.operators.conform import latest_valid_orders
from freightlens.operators.dimensions import latest_by
from freightlens.operators.facts import fact_telemetry_build as build_telemetry_facts
from freightlens.sources.tables import read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def cold_chain_alerts(spark: SparkSession, base: str) -> DataFrame:
    """A critical alert for every reading outside 2-8 °C."""
    return telemetry.cold_chain_alerts(_readings(spark, base))


def cold_chain_breach_count(spark: SparkSession, base: str) -> DataFrame:
    """The number of readings outside 2-8 °C."""
    return telemetry.cold_chain_breach_count(_readings(spark, base))


def telemetry_window_agg(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute device windows with the empty windows between readings."""
    return telemetry.telemetry_window_agg(_readings(spark, base), 300)


def telemetry_rollup(spark: SparkSession, base: str, width_seconds: int = 3000) -> DataFrame:
    """Device windows of any width in seconds, 50 minutes by default, with the empty windows between readings."""
    return telemetry.telemetry_window_agg(_readings(spark, base), width_seconds)


def cold_chain_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Every shipment of a cold-chain product judged against its category's temperature range (2 to 8 °C without one)."""
    state, _ = shipments.shipment_state(read_table(spark, base, "shipment_extract"))
    orders = latest_valid_orders(read_table(spark, base, "order_feed")).select("order_id", "product_id")
    products = latest_by(read_table(spark, base, "product_catalog"), "product_id", "updated_at").where("is_cold_chain")
    limit = lambda column, default: F.coalesce(column, F.lit(default)).cast("decimal(5,2)")
    ranged = products.join(read_table(spark, base, "temperature_ranges"), "category", "left").select(
        "product_id", "category", limit("min_temp_c", telemetry.COLD_CHAIN_MIN).alias("min_allowed"),
        limit("max_temp_c", telemetry.COLD_CHAIN_MAX).alias("max_allowed"))
    cold = state.select("shipment_id", "order_id").join(orders, "order_id").join(ranged, "product_id").select(
        "shipment_id", "product_id", "category", "min_allowed", "max_allowed")
    return telemetry.cold_chain_compliance(cold, _readings(spark, base))


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings far from the fleet-wide temperature mean (|z| >= 2.5)."""
    return telemetry.zscore_anomalies(_readings(spark, base))


def zscore_anomalies_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Readings far from their own device's temperature mean (|z| >= 2.5)."""
    return telemetry.zscore_anomalies_by_device(_readings(spark, base))


def cold_chain_excursions(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive out-of-range readings per device."""
    return telemetry.cold_chain_excursions(_readings(spark, base))


def shipment_cold_chain_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per shipment: breach counts and share, temperature extremes and reading span."""
    return telemetry.shipment_cold_chain_exposure(_readings(spark, base))


def device_latest_status(spark: SparkSession, base: str) -> DataFrame:
    """Each device's last reading time and the state it reported then."""
    return telemetry.device_latest_status(_readings(spark, base))


def temperature_quantiles_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per device."""
    return telemetry.temperature_quantiles_by_device(_readings(spark, base))


def approx_daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Reporting devices per UTC day."""
    return telemetry.daily_active_devices(_readings(spark, base))


def fact_telemetry_build(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry fact rows with stable reading keys and decimal metrics."""
    return build_telemetry_facts(_readings(spark, base))


def telemetry_json_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every raw message decoded and marked accepted or rejected with a reason."""
    return messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages"))


def telemetry_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per device: message count, late messages and delivery lag extremes."""
    return messages.telemetry_arrival_lag(messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages")))


def battery_low_alerts(spark: SparkSession, base: str, threshold: float = 20.0) -> DataFrame:
    """Sensors and trackers running low while they travel on a shipment that is not delivered yet."""
    state, _ = shipments.shipment_state(read_table(spark, base, "shipment_extract"))
    return telemetry.battery_low_alerts(
        read_table(spark, base, "sensor_readings").withColumnRenamed("timestamp", "reading_time"),
        read_table(spark, base, "tracker_status").withColumnRenamed("reported_at", "reading_time"), state, threshold)


def warehouse_arrivals(spark: SparkSession, base: str, radius_km: float = 50.0) -> DataFrame:
    """When tracked trucks reached and left the surroundings of each warehouse."""
    return tracks.warehouse_arrivals(_readings(spark, base), read_table(spark, base, "warehouse_sites"), radius_km)


def route_stops(spark: SparkSession, base: str, max_kmh: float = 1.0, min_minutes: float = 30) -> DataFrame:
    """Where and for how long each tracked truck stood still."""
    return tracks.route_stops(_readings(spark, base), max_kmh, min_minutes)
