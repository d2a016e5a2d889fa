"""Daily demand and the demand-forecasting features built on it.

Lags and rolling statistics count rows, not days: missing days are not
filled.  Every feature shares one window specification (per product, by
date), so Spark plans a single exchange, one sort and one window pass.  The
window groups daily rows, so a product's partition holds at most one row per
calendar day however many orders it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.calendars import calendar_features, holiday_flag

LAGS = (1, 7, 14, 30)
ROLLING = (7, 14, 30)


def daily_demand(orders: DataFrame, by: Sequence[str] = ("product_id",)) -> DataFrame:
    """Ordered quantity summed per ``by`` and order date, over observed pairs only."""
    keys = list(by)
    cond = F.col("order_date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        orders.where(cond)
        .groupBy(F.col("order_date").alias("demand_date"), *keys)
        .agg(F.sum("quantity_ordered").alias("quantity"))
    )


def _window(key: str = "product_id", order: str = "demand_date"):
    return Window.partitionBy(key).orderBy(order)


def lag_columns(lags: Sequence[int] = LAGS, key: str = "product_id") -> dict:
    """``qty_lag_k``: the quantity k rows earlier for the same product (rows, not days)."""
    w = _window(key)
    return {f"qty_lag_{k}": F.lag("quantity", k).over(w) for k in lags}


def rolling_mean_columns(sizes: Sequence[int] = ROLLING, key: str = "product_id") -> dict:
    """Mean of the previous n rows, current row excluded; null until n earlier rows exist."""
    out = {}
    for n in sizes:
        frame = _window(key).rowsBetween(-n, -1)
        out[f"qty_rolling_mean_{n}"] = F.when(F.count("quantity").over(frame) == n, F.avg("quantity").over(frame))
    return out


def rolling_std_columns(sizes: Sequence[int] = ROLLING, key: str = "product_id") -> dict:
    """Sample deviation (divisor n − 1) over the same frames as the rolling mean."""
    out = {}
    for n in sizes:
        frame = _window(key).rowsBetween(-n, -1)
        out[f"qty_rolling_std_{n}"] = F.when(F.count("quantity").over(frame) == n, F.stddev_samp("quantity").over(frame))
    return out


def demand_lags(demand: DataFrame) -> DataFrame:
    """Daily demand with its 1, 7, 14 and 30-row lags."""
    return demand.select("product_id", "demand_date", "quantity", *[c.alias(n) for n, c in lag_columns().items()])


def demand_rolling_mean(demand: DataFrame) -> DataFrame:
    """Daily demand with the means of the previous 7, 14 and 30 rows."""
    return demand.select("product_id", "demand_date", "quantity", *[c.alias(n) for n, c in rolling_mean_columns().items()])


def demand_rolling_std(demand: DataFrame) -> DataFrame:
    """Daily demand with the sample deviations of the previous 7, 14 and 30 rows."""
    return demand.select("product_id", "demand_date", "quantity", *[c.alias(n) for n, c in rolling_std_columns().items()])


FEATURE_COLUMNS = (
    ["product_id", "demand_date", "quantity"]
    + [f"qty_lag_{k}" for k in LAGS]
    + [f"qty_rolling_mean_{n}" for n in ROLLING]
    + [f"qty_rolling_std_{n}" for n in ROLLING]
    + ["dow", "month", "is_weekend", "quarter", "is_holiday"]
)


def demand_features(demand: DataFrame) -> DataFrame:
    """Daily demand plus 15 features: 4 lags, 3 rolling means, 3 rolling deviations, calendar and holiday."""
    feats = {**lag_columns(), **rolling_mean_columns(), **rolling_std_columns()}
    windowed = demand.select("product_id", "demand_date", "quantity", *[c.alias(n) for n, c in feats.items()])
    return holiday_flag(calendar_features(windowed, "demand_date"), "demand_date").select(*FEATURE_COLUMNS)


def latest_postal_codes(warehouses: DataFrame) -> DataFrame:
    """Each warehouse's postal code from its latest registration."""
    return warehouses.groupBy("warehouse_id").agg(
        F.max_by("postal_code", "updated_at").alias("warehouse_postal_code")
    )


def warehouse_daily_demand(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Demand per (date, product, warehouse) with the warehouse's postal code (null if unknown)."""
    demand = daily_demand(orders, by=("product_id", "warehouse_id"))
    return demand.join(latest_postal_codes(warehouses), "warehouse_id", "left").select(
        "demand_date", "product_id", "warehouse_id", "warehouse_postal_code", "quantity"
    )


def weather_enrich(demand: DataFrame, snapshots: DataFrame, daily: bool = False) -> DataFrame:
    """Attach the same-day weather at the warehouse's postal code to each demand row.

    By default every snapshot of the day matches, so a demand row repeats
    once per snapshot; ``daily=True`` joins the daily summary instead (one
    row per demand row).  Unmatched rows keep null weather.
    """
    if daily:
        from freightlens.operators.weather import weather_daily_summary

        summary = weather_daily_summary(snapshots).select(
            F.col("location_id").alias("warehouse_postal_code"),
            F.col("day").alias("demand_date"),
            "temp_c_mean", "precip_mm_sum", "wind_kmh_max",
        )
        return demand.join(summary, ["warehouse_postal_code", "demand_date"], "left").select(
            *demand.columns, "temp_c_mean", "precip_mm_sum", "wind_kmh_max"
        )
    from freightlens.functions.dates import utc_date

    snaps = snapshots.select(
        F.col("location_id").alias("warehouse_postal_code"),
        utc_date("timestamp").alias("demand_date"),
        "temp_c", "precip_mm", "wind_kmh",
    )
    return demand.join(snaps, ["warehouse_postal_code", "demand_date"], "left").select(
        *demand.columns, "temp_c", "precip_mm", "wind_kmh"
    )
