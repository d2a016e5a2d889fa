"""Raw sensor messages: topic routing, JSON decoding and delivery lag.

Decoding is a per-row projection (no shuffle), shared by the batch load and
the streams.  Every message lands in exactly one of accepted or rejected;
rejected rows carry a reason so a load can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.text import strip_ws
from freightlens.operators.selection import rows_where
from freightlens.operators.weather import NUMERIC_VARIANT, variant_type

# Telemetry topics: the prefix followed by exactly one non-empty level.
TELEMETRY_TOPIC = r"^fleet/telemetry/[^/]+$"
METRICS = ["temperature_c", "humidity_pct", "latitude", "longitude", "shock_g", "battery_pct"]
# ISO 8601 date-times: extended or basic form, 'T' or space, optional
# fraction, optional Z or ±hh:mm offset (none means UTC).
ISO_EXTENDED = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ISO_BASIC = r"^(\d{4})(\d{2})(\d{2})[T ](\d{2})(\d{2})(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

DECODED_COLUMNS = ["device_id", "shipment_id", "timestamp", *METRICS]
DECODE_OUTPUT = ["topic", "received_at", "accepted", "reason", *DECODED_COLUMNS]


ISO_PARTS = r"^(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2}):?(\d{2}):?(\d{2})"


def parse_iso_instant(text: Column) -> Column:
    """The instant an ISO 8601 string names, or null when it is not one.

    The shape is checked first (Spark's cast alone would accept a bare year
    and reject the basic form), then one regex pass rewrites the date and
    time in extended form, a missing offset becomes Z, and the cast reads
    the explicit offset, so the session time zone never applies.
    """
    shaped = text.rlike(ISO_EXTENDED) | text.rlike(ISO_BASIC)
    extended = F.regexp_replace(text, ISO_PARTS, "$1-$2-$3 $4:$5:$6")
    tail = F.substring(extended, -6, 6)
    has_offset = extended.endswith(F.lit("Z")) | (tail.startswith(F.lit("+")) | tail.startswith(F.lit("-")))
    with_offset = F.when(has_offset, extended).otherwise(F.concat(extended, F.lit("Z")))
    return F.when(shaped, with_offset).try_cast("timestamp")


FIELDS = ["device_id", "timestamp", *METRICS]


def telemetry_json_decode(messages: DataFrame, topic_pattern: str = TELEMETRY_TOPIC) -> DataFrame:
    """Decode ``(topic, payload, received_at)`` messages into typed readings with a verdict.

    The work is staged in projections so each JSON lookup runs once per
    message: parse, then pull each field's JSON type and text, then decide,
    then emit.
    """
    text = F.col("payload").cast("string")
    parsed = messages.select(
        "topic", "received_at",
        F.is_valid_utf8(text).alias("_utf8"),
        F.when(F.is_valid_utf8(text), F.try_parse_json(text)).alias("_v"),
    )
    v = F.col("_v")
    fields = parsed.select(
        "topic", "received_at", "_utf8",
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[variant_type(v, f"$.{f}").alias(f"_t_{f}") for f in FIELDS],
        *[F.try_variant_get(v, f"$.{f}", "string").alias(f"_s_{f}") for f in FIELDS],
        F.try_variant_get(v, "$.shipment_id", "string").alias("_shipment"),
    )
    typed = fields.select(
        "*",
        strip_ws("_s_device_id").alias("_device"),
        parse_iso_instant(F.col("_s_timestamp")).alias("_ts"),
        # A number's text and a numeric string both read as the same double.
        *[strip_ws(f"_s_{m}").try_cast("double").alias(f"_x_{m}") for m in METRICS],
    )
    reason = (
        F.when(~F.coalesce(F.col("topic").rlike(topic_pattern), F.lit(False)), F.lit("topic is not a telemetry topic"))
        .when(~F.col("_utf8"), F.lit("payload is not valid UTF-8"))
        .when(~F.col("_object"), F.lit("payload is not a JSON object"))
        .when(~F.coalesce(F.col("_t_device_id") == "STRING", F.lit(False)) | F.coalesce(F.col("_device") == "", F.lit(True)),
              F.lit("device_id missing or not a string"))
        .when(~F.coalesce(F.col("_t_timestamp") == "STRING", F.lit(False)), F.lit("timestamp missing or not a string"))
        .when(F.col("_ts").isNull(), F.lit("timestamp is not ISO 8601"))
    )
    for m in METRICS:
        t = F.col(f"_t_{m}")
        ok = t.isNull() | (t == "VOID") | t.rlike(NUMERIC_VARIANT) | (
            (t == "STRING") & F.coalesce(strip_ws(f"_s_{m}").rlike(DECIMAL_TEXT), F.lit(False)))
        reason = reason.when(~ok, F.lit(f"{m} is not a number"))
    judged = typed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    keep = F.col("accepted")
    return judged.select(
        "topic", "received_at", "accepted", "reason",
        F.when(keep, F.col("_device")).alias("device_id"),
        F.when(keep, F.col("_shipment")).alias("shipment_id"),
        F.when(keep, F.col("_ts")).alias("timestamp"),
        *[F.when(keep, F.col(f"_x_{m}")).alias(m) for m in METRICS],
    )


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """The typed readings of accepted messages."""
    return rows_where(decoded, F.col("accepted"), DECODED_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their topic, arrival time and reason, for quarantine."""
    return rows_where(decoded, ~F.col("accepted"), ["topic", "received_at", "reason"])


def telemetry_arrival_lag(decoded: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    """Per device: messages, those later than the allowance, and max/min delivery lag in seconds."""
    lag = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        rows_where(decoded, F.col("accepted"), ["device_id", "timestamp", "received_at"])
        .withColumn("lag", lag)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > allowed_seconds).alias("late_messages"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("lag").alias("min_lag_seconds"),
        )
    )
