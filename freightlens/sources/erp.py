"""ERP order lines read from the ERP database through Spark's JDBC reader.

The read is split into ``num_partitions`` ranges of the creation date, so
executors fetch in parallel, and the cursor condition is pushed down into
the database query.  Column names are mapped to the extract layout the
loads expect (``erp_order_extract``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ERP order fields and their names in the extract layout.
ERP_COLUMNS = {
    "VBELN": "vbeln", "KUNNR": "kunnr", "LIFNR": "lifnr", "WERKS": "werks", "MATNR": "matnr", "KWMENG": "kwmeng",
    "LMENG": "lmeng", "NETPR": "netpr", "WAERS": "waers", "ERDAT": "erdat", "EDATU": "edatu",
}
FETCH_SIZE = 5000


def read_erp_orders(spark: SparkSession, url: str, table: str, since: dt.date | str | None, lower: dt.date | str,
                    upper: dt.date | str, num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Order lines created on or after ``since`` (inclusive; null dates never), in the extract layout."""
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "ERDAT")
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", num_partitions)
        .option("fetchsize", FETCH_SIZE)
        .options(**(properties or {}))
        .load()
    )
    out = df.select(*[F.col(src).alias(dst) for src, dst in ERP_COLUMNS.items()])
    if since is not None:
        out = out.where(F.col("erdat") >= F.lit(str(since)).cast("date"))
    return out.where(F.col("erdat").isNotNull())
