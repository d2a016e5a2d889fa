"""Shipment state and delivery performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_date, utc_instant
from freightlens.functions.numeric import pct
from freightlens.functions.text import strip_ws
from freightlens.operators.conform import shipment_conform

SHIPMENT_STATE = [
    "shipment_id", "order_id", "carrier_id", "tracking_number", "origin_warehouse", "destination_zip",
    "weight_kg", "shipped_at", "expected_delivery", "actual_delivery", "is_on_time", "last_updated",
]


def since_filter(df: DataFrame, col: str, since) -> DataFrame:
    """Rows with ``col >= since``; a plain comparison, pushed down to the scan."""
    if since is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col) >= F.lit(since))


def latest_shipment_rows(shipments: DataFrame) -> DataFrame:
    """One row per ``shipment_id``: greatest ``last_updated``, then greatest ``extracted_at``."""
    rest = [c for c in shipments.columns if c != "shipment_id"]
    order = F.struct("last_updated", "extracted_at")
    out = shipments.groupBy("shipment_id").agg(F.max_by(F.struct(*rest), order).alias("_r"))
    return out.select("shipment_id", *[F.col("_r")[c].alias(c) for c in rest])


def incremental_shipment_extract(shipments: DataFrame, since="2026-04-01 00:00:00") -> DataFrame:
    """Rows changed since the watermark, reduced to the latest state per shipment, untrimmed."""
    return latest_shipment_rows(shipments.where(F.col("last_updated") >= utc_instant(since))).select(*shipments.columns)


def shipment_state(shipments: DataFrame, since=None) -> tuple[DataFrame, DataFrame]:
    """Accepted latest state per shipment, and the rejected rows with their reasons.

    ``is_on_time`` is the source flag when set, else actual ≤ expected
    delivery, and null while undelivered.  ``is_in_full`` (the source's own
    latest flag) rides along for the fact build.
    """
    if since is not None:
        shipments = shipments.where(F.col("last_updated") >= utc_instant(since))
    checked = shipment_conform(shipments)
    return accepted_state(checked), checked.where(~F.col("is_valid"))


def accepted_state(checked: DataFrame) -> DataFrame:
    """Latest state per shipment among the valid rows of ``shipment_conform``."""
    latest = latest_shipment_rows(checked.where("is_valid").drop("is_valid", "errors"))
    return latest.withColumn("is_on_time", F.coalesce(F.col("is_on_time"), F.col("actual_delivery") <= F.col("expected_delivery")))


def carrier_performance(state: DataFrame) -> DataFrame:
    """Per carrier: shipments, delivered, on-time share of delivered, mean transit days."""
    delivered = F.col("actual_delivery").isNotNull()
    transit = F.datediff("actual_delivery", utc_date("shipped_at"))
    agg = state.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & F.col("is_on_time")).alias("_on_time"),
        F.avg(F.when(delivered, transit)).alias("avg_transit_days"),
    )
    return agg.select("carrier_id", "shipments", "delivered", pct(F.col("_on_time"), F.col("delivered")).alias("on_time_pct"),
                      "avg_transit_days")


def lane_performance(facts: DataFrame) -> DataFrame:
    """Per lane (origin warehouse, five-digit ZIP): counts and on-time, in-full, OTIF rates."""
    delivered = F.col("actual_delivery_key").isNotNull()
    on_time = F.coalesce("is_on_time", F.lit(False))
    in_full = F.coalesce("is_in_full", F.lit(False))
    agg = facts.groupBy("origin_warehouse", F.substring("destination_zip", 1, 5).alias("zip5")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & on_time).alias("_ot"),
        F.count_if(delivered & in_full).alias("_if"),
        F.count_if(delivered & on_time & in_full).alias("_otif"),
    )
    return agg.select(
        "origin_warehouse", "zip5", "shipments", "delivered",
        pct(F.col("_ot"), F.col("delivered")).alias("on_time_pct"),
        pct(F.col("_if"), F.col("delivered")).alias("in_full_pct"),
        pct(F.col("_otif"), F.col("delivered")).alias("otif_pct"),
    )


def weather_delay_impact(state: DataFrame, postal_codes: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """On-time rate of delivered shipments by rain at the origin on the ship day."""
    delivered = state.where(F.col("actual_delivery").isNotNull()).select(
        "origin_warehouse", utc_date("shipped_at").alias("day"), "is_on_time"
    )
    located = delivered.join(postal_codes.withColumnRenamed("warehouse_id", "origin_warehouse"), "origin_warehouse", "left")
    wx = daily_weather.select(F.col("location_id").alias("warehouse_postal_code"), "day", "precip_mm_sum")
    joined = located.join(wx, ["warehouse_postal_code", "day"], "left")
    return joined.groupBy((F.col("precip_mm_sum") > 0).alias("wet")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("is_on_time")).alias("_on_time")
    ).select("wet", "shipments", pct(F.col("_on_time"), F.col("shipments")).alias("on_time_pct"))


def carrier_sla_breaches(state: DataFrame, carriers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Deliveries per carrier and month that took longer than the carrier's SLA tier allows.

    ``state`` has the latest state per shipment, ``carriers`` one row per
    carrier.  Without allowed days for its tier a carrier keeps its rows,
    with null breaches.
    """
    tier = F.upper(strip_ws("sla_tier"))
    allowed = carriers.select("carrier_id", tier.alias("sla_tier")).join(tiers, "sla_tier", "left")
    days = F.date_diff("actual_delivery", utc_date("shipped_at"))
    # Counted by days in transit first: the join then sees a few rows per carrier and month.
    taken = state.where(F.col("actual_delivery").isNotNull()).groupBy(
        "carrier_id", F.trunc("actual_delivery", "month").alias("delivery_month"), days.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    late = F.when(F.col("max_transit_days").isNotNull(), F.when(F.col("days") > F.col("max_transit_days"), F.col("n")).otherwise(0))
    months = taken.join(allowed, "carrier_id", "left").groupBy("carrier_id", "delivery_month", "sla_tier", "max_transit_days").agg(
        F.sum("n").alias("deliveries"), F.sum(late).alias("breaches"))
    return months.withColumn("breach_pct", 100.0 * F.col("breaches") / F.col("deliveries"))


def order_shipment_reconciliation(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Where orders and the warehouse system's shipments disagree, one row per finding.

    ``orders`` has one row per order and ``state`` one per shipment, both
    trimmed.  NO_SHIPMENT: a shipped or delivered order without shipment;
    NO_ORDER: a shipment of an unknown order; DELIVERY_DATE and ORIGIN: a pair
    that differs in delivery date, or in origin warehouse other than in case.
    """
    left = orders.select(F.col("order_id").alias("ordered"), "status", "warehouse_id", F.col("actual_delivery").alias("order_delivery"))
    right = state.select("order_id", "shipment_id", "origin_warehouse", "actual_delivery")
    both = left.join(right, F.col("ordered") == F.col("order_id"), "full")
    paired = F.col("ordered").isNotNull() & F.col("shipment_id").isNotNull()

    def finding(condition: Column, issue: str, order_value: Column, shipment_value: Column) -> Column:
        text = lambda value: value.cast("string")
        return F.when(condition, F.struct(F.lit(issue).alias("issue"), F.coalesce("ordered", "order_id").alias("order_id"), "shipment_id",
                                          text(order_value).alias("order_value"), text(shipment_value).alias("shipment_value")))

    none = F.lit(None)
    findings = F.array(
        finding(F.col("shipment_id").isNull() & F.col("status").isin("SHIPPED", "DELIVERED"), "NO_SHIPMENT", none, none),
        finding(F.col("ordered").isNull(), "NO_ORDER", none, none),
        finding(paired & ~F.col("order_delivery").eqNullSafe(F.col("actual_delivery")), "DELIVERY_DATE",
                F.col("order_delivery"), F.col("actual_delivery")),
        finding(paired & ~F.lower("warehouse_id").eqNullSafe(F.lower("origin_warehouse")), "ORIGIN",
                F.col("warehouse_id"), F.col("origin_warehouse")))
    return both.select(F.inline(F.array_compact(findings)))
