"""Delimited text files read under an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.schemas import ORDER_FEED

# Text forms shared by writers and readers of order files.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "nullValue": "",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = False, **options: str) -> DataFrame:
    """Read CSV files with a header under ``schema`` (never inferred).

    White space inside fields is kept, quoted commas and quotes survive, and
    an empty field reads as null.  A malformed value fails the read.  Large
    files are split over tasks; fields with line breaks need ``multi_line``,
    which reads each file in one task.
    """
    return spark.read.schema(schema).options(**{**CSV_OPTIONS, **options}).csv(path, multiLine=multi_line)


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order files in the order-feed layout."""
    return read_csv(spark, path, ORDER_FEED)
