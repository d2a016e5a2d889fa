"""Streamed sensor readings joined to streamed shipment changes.

Both sides wait for each other in the stream's state.  A trip waits as long as
readings can belong to it, a reading until no shipment change that it could
belong to can still arrive; then it leaves without a trip.  Event time moves on
with the data and, when a source is silent, with a *clock*: small files with
the current time that a scheduler drops into a folder.  Without it the last
readings of a silent fleet would wait for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_instant
from freightlens.operators import messages
from freightlens.operators.conform import shipment_conform
from freightlens.operators.selection import rows_where
from freightlens.schemas import SHIPMENT_EXTRACT
from freightlens.streaming.telemetry import stream_source_path

READING_DELAY = "12 hours"
SHIPMENT_DELAY = "31 days"
TRIP_LENGTH = "14 days"
TRIP_COLUMNS = ["carrier_id", "origin_warehouse", "destination_zip", "expected_delivery"]
READING_COLUMNS = ["device_id", "timestamp", "shipment_id", "temperature_c"]


def shipment_stream(spark: SparkSession, path: str) -> DataFrame:
    """Shipment rows read as a stream of Parquet files."""
    return spark.readStream.schema(SHIPMENT_EXTRACT).parquet(stream_source_path(path))


def tick(spark: SparkSession, clock: str, now: str) -> None:
    """Tell the streams that read ``clock`` that it is ``now`` (read as UTC)."""
    spark.range(1).select(utc_instant(now).alias("now")).coalesce(1).write.mode("append").parquet(clock)


def trip_telemetry(message_stream: DataFrame, shipments: DataFrame, clock: DataFrame) -> DataFrame:
    """Every accepted reading with the carrier, origin, destination and due date of its trip, null without one.

    A reading belongs to the undelivered shipment it names, from shipping to
    14 days later.  Readings that name none don't wait.
    """
    readings = messages.accepted_readings(messages.telemetry_json_decode(message_stream)).select(*READING_COLUMNS)
    named = readings.where(F.col("shipment_id").isNotNull()).unionByName(clock.select(F.col("now").alias("timestamp")), allowMissingColumns=True)
    checked = shipment_conform(shipments)
    trips = rows_where(checked, F.col("is_valid") & F.col("actual_delivery").isNull(), ["shipment_id", "shipped_at", *TRIP_COLUMNS])
    # The clock's rows must pass every filter that Spark moves in front of the watermarks: no shipment has an empty id.
    trips = trips.unionByName(clock.select(F.col("now").alias("shipped_at"), F.lit("").alias("shipment_id")), allowMissingColumns=True)
    trips = trips.withColumnRenamed("shipment_id", "trip_id")
    trips = trips.withWatermark("shipped_at", SHIPMENT_DELAY).dropDuplicates(["trip_id", "shipped_at", *TRIP_COLUMNS])
    during = (F.col("shipment_id") == F.col("trip_id")) & (F.col("timestamp") >= F.col("shipped_at")) & (
        F.col("timestamp") <= F.col("shipped_at") + F.expr(f"INTERVAL {TRIP_LENGTH}"))
    joined = named.withWatermark("timestamp", READING_DELAY).join(trips, during, "left_outer")
    joined = rows_where(joined, F.col("device_id").isNotNull(), [*READING_COLUMNS, *TRIP_COLUMNS])
    alone = readings.where(F.col("shipment_id").isNull())
    return joined.unionByName(alone, allowMissingColumns=True)


def start_trip_telemetry(message_stream: DataFrame, shipments: DataFrame, clock: str, sink: str, checkpoint: str, available_now: bool = True):
    """Append joined readings to a file sink, which commits every batch once."""
    ticks = message_stream.sparkSession.readStream.schema("now TIMESTAMP").parquet(clock)
    writer = trip_telemetry(message_stream, shipments, ticks).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
