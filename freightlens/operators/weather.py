"""Weather service responses: validation, flattening and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_date
from freightlens.operators.selection import rows_where

# JSON number types as reported by schema_of_variant.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
MS_TO_KMH = 3.6


def variant_type(v: Column, path: str) -> Column:
    """The JSON type at ``path`` ('STRING', 'BIGINT', 'VOID' for null, ...); null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(v: Column, path: str) -> Column:
    return F.coalesce(variant_type(v, path).rlike(NUMERIC_VARIANT), F.lit(False))


def weather_parse(responses: DataFrame) -> DataFrame:
    """Every response with ``accepted``, ``reason`` and the snapshot fields when accepted.

    Accepted: status 200 and a JSON object with numeric main.temp,
    main.humidity and wind.speed and a first weather element with a string
    ``main``.  Wind converts from m/s to km/h; missing rain is 0.0 mm.
    """
    v = F.try_parse_json("body")
    parsed = responses.withColumn("v", v)
    v = F.col("v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), F.concat(F.lit("http status "), F.coalesce(F.col("http_status").cast("string"), F.lit("none"))))
        .when(~is_object, F.lit("body is not a JSON object"))
        .when(~_is_number(v, "$.main.temp"), F.lit("main.temp is not a number"))
        .when(~_is_number(v, "$.main.humidity"), F.lit("main.humidity is not a number"))
        .when(~_is_number(v, "$.wind.speed"), F.lit("wind.speed is not a number"))
        .when(~F.coalesce(variant_type(v, "$.weather[0].main") == "STRING", F.lit(False)), F.lit("no weather condition"))
    )
    ok = reason.isNull()

    def take(col: Column) -> Column:
        return F.when(ok, col)

    return parsed.select(
        "location_id",
        F.col("fetched_at").alias("timestamp"),
        ok.alias("accepted"),
        reason.alias("reason"),
        take(F.try_variant_get(v, "$.main.temp", "double")).alias("temp_c"),
        take(F.try_variant_get(v, "$.main.humidity", "double")).alias("humidity_pct"),
        take(F.try_variant_get(v, "$.wind.speed", "double") * F.lit(MS_TO_KMH)).alias("wind_kmh"),
        take(F.try_variant_get(v, "$.weather[0].main", "string")).alias("condition"),
        take(F.coalesce(F.try_variant_get(v, "$.rain['1h']", "double"), F.lit(0.0))).alias("precip_mm"),
        "http_status",
        "body",
    )


SNAPSHOT_COLUMNS = ["location_id", "timestamp", "temp_c", "humidity_pct", "wind_kmh", "condition", "precip_mm"]


def weather_json_flatten(responses: DataFrame) -> DataFrame:
    """Accepted responses as typed weather snapshots in metric units."""
    return rows_where(weather_parse(responses), F.col("accepted"), SNAPSHOT_COLUMNS)


def weather_daily_summary(snapshots: DataFrame) -> DataFrame:
    """Per location and UTC day: snapshot count, mean temperature, total rain, peak wind."""
    return snapshots.groupBy("location_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("temp_c").alias("temp_c_mean"),
        F.sum("precip_mm").alias("precip_mm_sum"),
        F.max("wind_kmh").alias("wind_kmh_max"),
    )
