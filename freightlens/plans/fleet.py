"""Fleet figures over long spans, kept up from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_instant
from freightlens.operators import fleet
from freightlens.session import run_folder
from freightlens.sources import store
from freightlens.sources.tables import read_table


def refresh_summaries(spark: SparkSession, readings: DataFrame, path: str, since: str | None = None) -> None:
    """Summarise the days from ``since`` (an ISO date) on and store one row per day in place of earlier ones.

    By default a run starts on the day after the last one stored, so it reads
    new days only.  Pass an earlier date when readings came late, or when the
    last run was before the end of its day.
    """
    if since is None and store.table_exists(spark, path):
        since = str(spark.read.parquet(path).agg(F.date_add(F.max("day"), 1)).first()[0])
    new = readings if since is None else readings.where(F.col("timestamp") >= utc_instant(since))
    fleet.daily_summaries(new).repartitionByRange("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def fleet_rolling_30_days(spark: SparkSession, base: str) -> DataFrame:
    """Readings, active devices and temperature percentiles of the 30 days up to each day, from stored summaries."""
    path = f"{run_folder(spark, 'fleet_rolling_30_days')}/daily_summaries"
    refresh_summaries(spark, read_table(spark, base, "sensor_readings"), path)
    return fleet.rolling_figures(spark.read.parquet(path))
