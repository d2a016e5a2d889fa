"""The batch operations report: fulfilment KPIs and telemetry and demand counts as metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import demand, kpi, telemetry
from freightlens.sources.tables import read_table


def operations_report(orders: DataFrame, readings: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Seven ``(metric, value)`` rows built as one plan; every count is an aggregate, not a collect."""
    kpis = kpi.kpi_summary(orders).unpivot([], kpi.KPI_COLUMNS, "metric", "value")
    counts = [
        ("window_rows", telemetry.count_windows(readings, window_seconds)),
        ("breach_count", telemetry.cold_chain_breach_count(readings)),
        ("feature_rows", demand.demand_features(demand.daily_demand(orders)).agg(F.count(F.lit(1)))),
    ]
    out = kpis.select("metric", F.col("value").cast("double").alias("value"))
    for name, df in counts:
        out = out.unionByName(df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("double").alias("value")))
    return out


def operations_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The report over the order feed and the sensor export, both read under fixed schemas."""
    return operations_report(read_table(spark, base, "order_feed"), read_table(spark, base, "sensor_readings"))
