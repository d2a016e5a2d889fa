"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): (node, root) for every linked node, its component's smallest node as root.

    Alternates between linking every node's larger neighbours, and then its
    smaller ones, to the smallest node around it, until each component is a
    star.  The links are written to the checkpoint folder in every round.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node <> root")
        edges = smaller.union(lowest).toDF("node", "root").distinct()
