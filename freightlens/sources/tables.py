"""Read the source extracts from a folder of Parquet tables under explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.schemas import SOURCES


def table_path(base: str, name: str) -> str:
    """Where the extract ``name`` is stored under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract ``name`` stored under ``base`` with its fixed schema.

    The schema is passed to the reader, so Spark never infers types and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(SOURCES[name]).parquet(table_path(base, name))
