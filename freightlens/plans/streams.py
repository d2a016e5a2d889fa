"""Stream jobs run as bounded ``availableNow`` runs over the stored messages.

Each run consumes the input available at its start, commits its offsets and
stops; the returned DataFrame reads the sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.session import run_folder
from freightlens.sources.tables import table_path
from freightlens.streaming import excursions, trips
from freightlens.streaming import telemetry as streams


def stream_telemetry_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Accepted readings delivered by a bounded ingest run over the messages."""
    root = run_folder(spark, "stream_telemetry_ingest")
    q = streams.start_telemetry_ingest(streams.message_stream(spark, table_path(base, "telemetry_messages")),
                                       f"{root}/messages", f"{root}/_checkpoint")
    q.awaitTermination()
    return streams.ingested_readings(spark, f"{root}/messages")


def stream_cold_chain_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts raised by a bounded run of the live cold-chain stream."""
    root = run_folder(spark, "stream_cold_chain_alerts")
    q = streams.start_cold_chain_alerts(streams.message_stream(spark, table_path(base, "telemetry_messages")),
                                        f"{root}/alerts", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def stream_telemetry_window_agg(spark: SparkSession, base: str) -> DataFrame:
    """Current five-minute window aggregates after a bounded run of the stream."""
    root = run_folder(spark, "stream_telemetry_window_agg")
    q = streams.start_window_aggregates(streams.message_stream(spark, table_path(base, "telemetry_messages")),
                                        f"{root}/windows", f"{root}/_checkpoint")
    q.awaitTermination()
    return streams.read_windows(spark, f"{root}/windows")


def stream_excursion_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts and all-clears raised by a bounded run of the excursion stream."""
    root = run_folder(spark, "stream_excursion_alerts")
    messages = streams.message_stream(spark, table_path(base, "telemetry_messages"))
    excursions.start_excursion_alerts(messages, f"{root}/events", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/events")


def stream_trip_telemetry(spark: SparkSession, base: str, end: str = "2100-01-01 00:00:00") -> DataFrame:
    """Readings with their trips after both streams are drained and, the clock being set to ``end``, all waiting is over."""
    root = run_folder(spark, "stream_trip_telemetry")
    for now in ("1970-01-01 00:00:00", end):
        trips.tick(spark, f"{root}/clock", now)
        trips.start_trip_telemetry(
            streams.message_stream(spark, table_path(base, "telemetry_messages")), trips.shipment_stream(spark, table_path(base, "shipment_extract")),
            f"{root}/clock", f"{root}/readings", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/readings")
