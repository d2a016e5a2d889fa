"""Telemetry streams: ingest, live cold-chain alerts and incremental window aggregates.

All three share the batch decoder, so a reading means the same thing in a
stream and in a scheduled load.  Progress is checkpointed: a restart resumes
from the last committed offsets.  A file sink commits each micro-batch once,
and windows are merged by key, so a batch replayed after a failure never adds
rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_date, utc_wall_clock
from freightlens.functions.numeric import valid_double
from freightlens.operators import messages
from freightlens.operators.telemetry import WINDOW_METRICS, cold_chain_alerts
from freightlens.schemas import TELEMETRY_MESSAGES
from freightlens.sources import store

WINDOW_TABLE = "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, " + "".join(
    f"{m}_{s} DOUBLE, " for m in WINDOW_METRICS for s in ("mean", "min", "max")) + "shock_g_max DOUBLE, batch_id LONG, window_day DATE, window_hour INT"
INGESTED = ("topic STRING, received_at TIMESTAMP, reason STRING, device_id STRING, shipment_id STRING, timestamp TIMESTAMP, "
            + "".join(f"{m} DOUBLE, " for m in messages.METRICS) + "accepted BOOLEAN, received_date DATE")
WATERMARK = "10 minutes"
WINDOW = "5 minutes"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob matching a single file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw ``(topic, payload, received_at)`` messages read as a stream of Parquet files.

    A trigger takes all files that have arrived, unless the caller caps them.
    """
    reader = spark.readStream.schema(TELEMETRY_MESSAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


def start_telemetry_ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Decode every message into ``sink``, accepted readings and rejected messages apart, each by day of arrival.

    The folders grow with the calendar, not with the number of micro-batches.
    """
    decoded = messages.telemetry_json_decode(stream).withColumn("received_date", utc_date("received_at"))
    writer = decoded.writeStream.format("parquet").partitionBy("accepted", "received_date").option("path", sink).option(
        "checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_readings(spark: SparkSession, sink: str) -> DataFrame:
    """The accepted readings, redelivered ones included."""
    return spark.read.schema(INGESTED).parquet(sink).where("accepted").select("topic", *messages.DECODED_COLUMNS)


def ingest_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """The rejected messages with their reasons."""
    return spark.read.schema(INGESTED).parquet(sink).where("NOT accepted").select("topic", "received_at", "reason")


def start_cold_chain_alerts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append a CRITICAL alert per streamed reading outside 2-8 °C to a file sink.

    The file sink commits each batch once (its metadata log), so a restart
    repeats no alert batch.  A 30-second trigger keeps alerts well inside
    the five-minute target.
    """
    readings = messages.accepted_readings(messages.telemetry_json_decode(stream))
    writer = cold_chain_alerts(readings).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def window_aggregates(readings: DataFrame, watermark: str = WATERMARK, width: str = WINDOW) -> DataFrame:
    """Per device and epoch-aligned tumbling window: temperature/humidity mean, min, max and peak shock.

    Duplicates are dropped on (device_id, timestamp) within the watermark;
    readings older than the watermark are left out.  Empty windows are not
    emitted.
    """
    deduped = readings.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(["device_id", "timestamp"])
    aggs = []
    for m in WINDOW_METRICS:
        v = valid_double(F.col(m))
        aggs += [F.avg(v).alias(f"{m}_mean"), F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    aggs.append(F.max(valid_double(F.col("shock_g"))).alias("shock_g_max"))
    grouped = deduped.groupBy("device_id", F.window("timestamp", width).alias("w")).agg(*aggs)
    return grouped.select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in ("device_id", "w")])


def merge_windows(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Put the windows that a micro-batch updated in place of their earlier rows."""
    spark = batch.sparkSession
    rows = batch.withColumns({"batch_id": F.lit(batch_id).cast("long"), "window_day": utc_date("window_start"),
                              "window_hour": F.hour(utc_wall_clock("window_start"))})
    with store.staging_folder(spark, sink) as staging:
        store.merge_by_period(spark, rows, sink, ["device_id", "window_start"], "batch_id", ["window_day", "window_hour"], staging)


def start_window_aggregates(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep the table of window aggregates current, one row per window.

    Update mode emits a window whenever it changes, and the watermark lets
    the state of closed windows go, so state stays bounded however long the
    stream runs.  The table is partitioned by day and hour; a batch rewrites the hours
    of its windows only, and reading it costs no more after many batches.
    """
    readings = messages.accepted_readings(messages.telemetry_json_decode(stream))
    writer = window_aggregates(readings).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: merge_windows(batch, batch_id, sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_windows(spark: SparkSession, sink: str) -> DataFrame:
    """The current value of every window."""
    return spark.read.schema(WINDOW_TABLE).parquet(sink).drop("batch_id", "window_day", "window_hour")
