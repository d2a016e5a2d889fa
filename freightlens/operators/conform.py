"""Row validation against the entity models: trim, default, then list broken rules.

Each entity's rules are column expressions evaluated in one projection; the
result keeps every input row and adds ``is_valid`` and ``errors`` (failing
column names in ascending order), so valid plus rejected rows always equal
the input and a load can quarantine the rejects with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.text import error_list, is_blank, strip_ws

# The order lifecycle states accepted by the order model, case-sensitive.
ORDER_STATUSES = ["PENDING", "CONFIRMED", "PICKING", "SHIPPED", "DELIVERED", "CANCELLED"]
MAX_ID_LENGTH = 64
MAX_CURRENCY_LENGTH = 3

ORDER_ID_COLUMNS = ["order_id", "customer_id", "supplier_id", "warehouse_id", "product_id"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "supplier_id", "warehouse_id", "product_id", "quantity_ordered",
    "quantity_shipped", "unit_price", "currency", "order_date", "requested_delivery", "actual_delivery",
    "status", "source_system", "extracted_at",
]
SHIPMENT_STRING_COLUMNS = [
    "shipment_id", "order_id", "carrier_id", "tracking_number", "origin_warehouse", "destination_zip",
    "source_system",
]
SHIPMENT_REQUIRED_STRINGS = ["shipment_id", "order_id", "carrier_id", "origin_warehouse", "destination_zip", "source_system"]
SHIPMENT_REQUIRED_VALUES = ["shipped_at", "expected_delivery", "extracted_at"]


def _with_verdict(df: DataFrame, rules: dict) -> DataFrame:
    return df.withColumn("errors", error_list(rules)).select(
        *[c for c in df.columns], (F.size("errors") == 0).alias("is_valid"), "errors"
    )


def _id_rule(col: str):
    return is_blank(col) | (F.length(col) > MAX_ID_LENGTH)


def order_validate(orders: DataFrame) -> DataFrame:
    """Trim order strings, default currency (USD) and status (PENDING), and mark each row."""
    trimmed = orders.select(
        *[strip_ws(c).alias(c) for c in ORDER_ID_COLUMNS],
        "quantity_ordered", "quantity_shipped", "unit_price",
        F.coalesce(strip_ws("currency"), F.lit("USD")).alias("currency"),
        "order_date", "requested_delivery", "actual_delivery",
        F.coalesce(strip_ws("status"), F.lit("PENDING")).alias("status"),
        strip_ws("source_system").alias("source_system"),
        "extracted_at",
    )
    rules = {c: _id_rule(c) for c in ORDER_ID_COLUMNS}
    rules.update(
        source_system=is_blank("source_system"),
        quantity_ordered=F.col("quantity_ordered").isNull() | (F.col("quantity_ordered") < 1),
        quantity_shipped=F.col("quantity_shipped").isNull() | (F.col("quantity_shipped") < 0),
        unit_price=F.col("unit_price").isNull() | (F.col("unit_price") < 0),
        order_date=F.col("order_date").isNull(),
        requested_delivery=F.col("requested_delivery").isNull(),
        extracted_at=F.col("extracted_at").isNull(),
        currency=F.length("currency") > MAX_CURRENCY_LENGTH,
        status=~F.col("status").isin(ORDER_STATUSES),
    )
    return _with_verdict(trimmed, rules)


def latest_valid_orders(orders: DataFrame) -> DataFrame:
    """Valid orders, one per ``order_id``: the state with the latest ``extracted_at``.

    A grouped ``max_by`` combines partially on each executor, so re-extracts
    of one order never gather in a single task before being reduced.
    """
    valid = order_validate(orders).where("is_valid").drop("is_valid", "errors")
    rest = [c for c in valid.columns if c != "order_id"]
    latest = valid.groupBy("order_id").agg(F.max_by(F.struct(*rest), F.col("extracted_at")).alias("r"))
    return latest.select("order_id", *[F.col("r")[c].alias(c) for c in rest])


def shipment_conform(shipments: DataFrame) -> DataFrame:
    """Trim shipment strings (case kept) and mark rows missing a mandatory field."""
    trimmed = shipments.select(*[strip_ws(c).alias(c) if c in SHIPMENT_STRING_COLUMNS else F.col(c) for c in shipments.columns])
    rules = {c: is_blank(c) for c in SHIPMENT_REQUIRED_STRINGS}
    rules.update({c: F.col(c).isNull() for c in SHIPMENT_REQUIRED_VALUES})
    return _with_verdict(trimmed, rules)


def supplier_conform(suppliers: DataFrame) -> DataFrame:
    """Default tier (STANDARD) and terms (30 days); id, name and country are required."""
    defaulted = suppliers.withColumns(
        {
            "quality_tier": F.coalesce("quality_tier", F.lit("STANDARD")),
            "contract_terms_days": F.coalesce("contract_terms_days", F.lit(30).cast("bigint")),
        }
    )
    rules = {c: F.col(c).isNull() for c in ["supplier_id", "name", "country"]}
    return _with_verdict(defaulted, rules)


def erp_order_normalize(erp: DataFrame) -> DataFrame:
    """Rename ERP order columns to the order model and convert their types.

    Quantities are truncated toward zero, a missing delivered quantity is 0,
    and identifiers stay as given (a null stays null).
    """
    return erp.select(
        F.col("vbeln").alias("order_id"),
        F.col("kunnr").alias("customer_id"),
        F.col("lifnr").alias("supplier_id"),
        F.col("werks").alias("warehouse_id"),
        F.col("matnr").alias("product_id"),
        F.col("kwmeng").cast("bigint").alias("quantity_ordered"),
        F.coalesce(F.col("lmeng").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity_shipped"),
        F.col("netpr").cast("double").alias("unit_price"),
        F.col("waers").alias("currency"),
        F.col("erdat").alias("order_date"),
        F.col("edatu").alias("requested_delivery"),
    )


ERP_ORDER_COLUMNS = [
    "order_id", "customer_id", "supplier_id", "warehouse_id", "product_id", "quantity_ordered",
    "quantity_shipped", "unit_price", "currency", "order_date", "requested_delivery", "status",
]


def erp_order_conform(erp: DataFrame) -> DataFrame:
    """ERP lines mapped to order rows for loading, trimmed, defaulted and marked.

    Adds ``erdat`` back so the load can advance its cursor.
    """
    mapped = erp.select(
        *[strip_ws(src).alias(dst) for src, dst in
          [("vbeln", "order_id"), ("kunnr", "customer_id"), ("lifnr", "supplier_id"), ("werks", "warehouse_id"), ("matnr", "product_id")]],
        F.col("kwmeng").cast("bigint").alias("quantity_ordered"),
        F.coalesce(F.col("lmeng").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity_shipped"),
        F.col("netpr").cast("decimal(18,4)").alias("unit_price"),
        F.coalesce("waers", F.lit("USD")).alias("currency"),
        F.col("erdat").alias("order_date"),
        F.col("edatu").alias("requested_delivery"),
        F.lit("PENDING").alias("status"),
    )
    rules = {c: _id_rule(c) for c in ORDER_ID_COLUMNS}
    rules.update(
        quantity_ordered=F.col("quantity_ordered").isNull() | (F.col("quantity_ordered") < 1),
        quantity_shipped=F.col("quantity_shipped") < 0,
        unit_price=F.col("unit_price").isNull() | (F.col("unit_price") < 0),
        currency=F.length("currency") > MAX_CURRENCY_LENGTH,
        order_date=F.col("order_date").isNull(),
        requested_delivery=F.col("requested_delivery").isNull(),
    )
    return _with_verdict(mapped, rules)
