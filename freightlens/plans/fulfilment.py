"""Order fulfilment jobs: KPIs, scorecards, backorders and order validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import conform, kpi
from freightlens.operators.quality import null_rate
from freightlens.operators.shipments import since_filter
from freightlens.sources.tables import read_table

AS_OF = "2026-07-01"


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_feed")


def kpi_otif(spark: SparkSession, base: str) -> DataFrame:
    """On-time-in-full percentage of delivered orders."""
    return kpi.fulfilment_kpis(_orders(spark, base)).select("otif_pct")


def kpi_fill_rate(spark: SparkSession, base: str) -> DataFrame:
    """Shipped quantity as a percentage of ordered quantity."""
    return kpi.fulfilment_kpis(_orders(spark, base)).select("fill_rate_pct")


def kpi_avg_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean whole days from order to delivery over delivered orders."""
    return kpi.fulfilment_kpis(_orders(spark, base)).select("avg_lead_time_days")


def kpi_backorder_rate(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of all orders shipped short."""
    return kpi.fulfilment_kpis(_orders(spark, base)).select("backorder_rate_pct")


def kpi_summary(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """All four KPIs in one scan, labelled with ``as_of``."""
    return kpi.kpi_summary(_orders(spark, base), as_of)


def kpi_by_warehouse_month(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per warehouse and order month for trend dashboards."""
    orders = _orders(spark, base)
    return kpi.fulfilment_kpis(orders, by=["warehouse_id", F.trunc("order_date", "month").alias("order_month")])


def supplier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per-supplier KPIs with the supplier's current name and quality tier."""
    orders = _orders(spark, base).where(F.col("supplier_id").isNotNull())
    scores = kpi.fulfilment_kpis(orders, by=["supplier_id"])
    current = read_table(spark, base, "supplier_versions").where("is_current")
    names = current.groupBy("supplier_id").agg(F.max_by(F.struct("name", "quality_tier"), "supplier_sk").alias("s"))
    return scores.join(names, "supplier_id", "left").select(
        "supplier_id", F.col("s.name").alias("name"), F.col("s.quality_tier").alias("quality_tier"),
        "orders", *kpi.KPI_COLUMNS,
    )


def lead_time_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50 and p90 lead time per warehouse."""
    return kpi.lead_time_percentiles(_orders(spark, base), "warehouse_id")


def open_backorders(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Latest valid orders still shipped short and not cancelled."""
    return kpi.open_backorders(conform.latest_valid_orders(_orders(spark, base)), as_of)


def top_products_by_demand(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the greatest ordered quantity."""
    return kpi.top_products_by_demand(_orders(spark, base), 10)


def order_validate(spark: SparkSession, base: str) -> DataFrame:
    """Every order row trimmed, defaulted and marked valid or with its broken rules."""
    return conform.order_validate(_orders(spark, base))


def erp_order_normalize(spark: SparkSession, base: str) -> DataFrame:
    """ERP order lines renamed and typed as orders."""
    return conform.erp_order_normalize(read_table(spark, base, "erp_order_extract"))


def incremental_order_extract(spark: SparkSession, base: str, since: str = "2026-04-01") -> DataFrame:
    """ERP order lines created on or after ``since`` (inclusive), unchanged."""
    return since_filter(read_table(spark, base, "erp_order_extract"), "erdat", F.lit(since).cast("date"))


def dq_null_rate(spark: SparkSession, base: str) -> DataFrame:
    """Null-rate gate over the critical order columns."""
    return null_rate(_orders(spark, base))


def supplier_conform(spark: SparkSession, base: str) -> DataFrame:
    """Incoming supplier rows with defaults, marked valid or with failing columns."""
    return conform.supplier_conform(read_table(spark, base, "supplier_master"))


def shipment_conform(spark: SparkSession, base: str) -> DataFrame:
    """Shipment rows trimmed and marked valid or with failing columns."""
    return conform.shipment_conform(read_table(spark, base, "shipment_extract"))


def record_conform(spark: SparkSession, base: str) -> DataFrame:
    """Conformance of each entity's extract: rows, valid rows and rejected rows per entity.

    Shipments and suppliers go through their model rules, telemetry messages
    and weather responses through their decoders; each summary is one
    aggregate over one scan.
    """
    from freightlens.operators import messages, weather

    checks = [
        ("shipment", conform.shipment_conform(read_table(spark, base, "shipment_extract")), "is_valid"),
        ("supplier", conform.supplier_conform(read_table(spark, base, "supplier_master")), "is_valid"),
        ("telemetry", messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages")), "accepted"),
        ("weather", weather.weather_parse(read_table(spark, base, "weather_responses")), "accepted"),
    ]
    out = None
    for entity, df, flag in checks:
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(flag)).alias("valid")).select(
            F.lit(entity).alias("entity"), "rows", "valid", (F.col("rows") - F.col("valid")).alias("rejected")
        )
        out = row if out is None else out.unionByName(row)
    return out
