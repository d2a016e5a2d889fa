"""Fulfilment KPIs: on-time-in-full, fill rate, lead time and backorder rate.

All four come out of one aggregate, so the orders are scanned once, and the
aggregate combines partially on the map side before any shuffle.  Passing
``by`` turns the whole-table figures into per-group figures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import MICROS_PER_DAY
from freightlens.functions.numeric import pct

KPI_COLUMNS = ["otif_pct", "fill_rate_pct", "avg_lead_time_days", "backorder_rate_pct"]


def _kpi_parts() -> list[Column]:
    delivered = F.col("actual_delivery").isNotNull()
    on_time = F.col("actual_delivery") <= F.col("requested_delivery")
    in_full = F.col("quantity_shipped") >= F.col("quantity_ordered")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("_delivered"),
        # A comparison with a null is null, which count_if does not count,
        # while the row still counts in the denominator.
        F.count_if(delivered & on_time & in_full).alias("_otif_hits"),
        F.coalesce(F.sum("quantity_shipped"), F.lit(0)).alias("_shipped"),
        F.sum("quantity_ordered").alias("_ordered"),
        F.avg(F.when(delivered, F.datediff("actual_delivery", "order_date"))).alias("_lead"),
        F.count_if(F.col("quantity_shipped") < F.col("quantity_ordered")).alias("_short"),
    ]


def _kpi_values() -> list[Column]:
    return [
        pct(F.col("_otif_hits"), F.col("_delivered")).alias("otif_pct"),
        pct(F.col("_shipped"), F.col("_ordered")).alias("fill_rate_pct"),
        F.when(F.col("_delivered") == 0, F.lit(0.0)).otherwise(F.col("_lead")).alias("avg_lead_time_days"),
        pct(F.col("_short"), F.col("orders")).alias("backorder_rate_pct"),
    ]


def fulfilment_kpis(orders: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """The four KPIs, with an ``orders`` count, per group of ``by`` (one row when empty).

    Delivered means ``actual_delivery`` is set; ``status`` is not read, so
    cancelled orders count.  Empty denominators give 0.0, except the lead
    time, which is null when delivered rows all lack an order date.
    """
    keys = list(by)
    agg = orders.groupBy(*keys).agg(*_kpi_parts())
    return agg.select(*agg.columns[: len(keys)], "orders", *_kpi_values())


def kpi_summary(orders: DataFrame, as_of: dt.date | str = "2026-07-01") -> DataFrame:
    """One row with the four KPIs and ``as_of``, a label that filters nothing."""
    return fulfilment_kpis(orders).select(*KPI_COLUMNS, F.lit(str(as_of)).cast("date").alias("as_of"))


def kpi_metric_rows(orders: DataFrame, as_of: dt.date | str = "2026-07-01") -> DataFrame:
    """The KPI summary unpivoted to ``(as_of, metric, value)`` rows for dashboards."""
    return kpi_summary(orders, as_of).unpivot("as_of", KPI_COLUMNS, "metric", "value").select(
        "as_of", "metric", F.col("value").cast("double").alias("value")
    )


def lead_time_percentiles(orders: DataFrame, by: str = "warehouse_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 lead time in days per group, with the exact delivery count.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    warehouse is summarised partially on every executor; its rank error is
    at most n / accuracy.
    """
    lead = orders.where(F.col("actual_delivery").isNotNull() & F.col("order_date").isNotNull()).select(
        by, F.datediff("actual_delivery", "order_date").alias("lead")
    )
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return lead.groupBy(by).agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")).select(
        by, "deliveries", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def open_backorders(orders: DataFrame, as_of: dt.date | str = "2026-07-01") -> DataFrame:
    """Orders still shipped short and not cancelled, with missing quantity and days open."""
    return orders.where(
        (F.col("quantity_shipped") < F.col("quantity_ordered")) & ~F.col("status").eqNullSafe("CANCELLED")
    ).select(
        "order_id",
        "product_id",
        "warehouse_id",
        "order_date",
        (F.col("quantity_ordered") - F.col("quantity_shipped")).alias("backorder_qty"),
        F.datediff(F.lit(str(as_of)).cast("date"), "order_date").cast("bigint").alias("days_open"),
    )


def top_products_by_demand(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total ordered quantity, ranked 1..k.

    The limit is the feature: each partition keeps its own top k before a
    single small merge (TakeOrderedAndProject), so no task sees all products.
    """
    totals = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_ordered").alias("total_quantity"))
    )
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_quantity").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "total_quantity")


def otif_by_delivery_day(states: DataFrame) -> DataFrame:
    """On-time-in-full per delivery day as published a day later and as the latest states have it.

    ``states`` are all valid order states.  A day's published figures take
    each order's latest state extracted before midnight (UTC) after the next
    day, so an order counts by the state that the next one had not replaced
    by then.
    """
    state = ["order_id", "extracted_at", "quantity_ordered", "quantity_shipped", "requested_delivery", "actual_delivery"]
    day = F.unix_date("actual_delivery").cast("long")
    published_at = F.timestamp_micros((day + 2) * F.lit(MICROS_PER_DAY))
    following = F.lead("extracted_at").over(Window.partitionBy("order_id").orderBy("extracted_at"))
    seen = states.select(*state).distinct().withColumn("following", following).where("actual_delivery IS NOT NULL")
    good = F.coalesce((F.col("actual_delivery") <= F.col("requested_delivery")) & (F.col("quantity_shipped") >= F.col("quantity_ordered")), F.lit(False))
    latest = F.col("following").isNull()
    published = (F.col("extracted_at") < published_at) & (latest | (F.col("following") >= published_at))
    share = lambda which: pct(F.count_if(which & good), F.count_if(which))
    days = seen.groupBy(F.col("actual_delivery").alias("delivery_date")).agg(
        F.count_if(published).alias("published_deliveries"), share(published).alias("published_otif_pct"),
        F.count_if(latest).alias("deliveries"), share(latest).alias("otif_pct"))
    return days.where("published_deliveries > 0 OR deliveries > 0")
