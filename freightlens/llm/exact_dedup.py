"""Exact deduplication by a tree merge of digest runs.

Each partition of the documents starts as one run: its distinct digests, each
with the document to keep and the number of copies.  In every round ``FAN_IN``
neighbouring runs become one by a sorted merge on the digest, until a single
run is left.  A copy is thus dropped in the first round in which it meets its twin,
and no task ever holds more than its share of the digests of a few runs.  Only
digests travel, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

FAN_IN = 4


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, digest (SHA-256) and n_bytes of every text; null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.octet_length(text).cast("long").alias("n_bytes"))


def merge_runs(runs: DataFrame, last_run: int, keep: str) -> DataFrame:
    """Merge runs (run, digest, n_bytes, keep_id, group_size) round by round into one.

    In each round the runs that become one are dealt by digest to tasks and
    sorted, so equal digests of different runs lie side by side; of these the
    first stays, by the smallest or largest id, with all their copies.
    Entries count as equal only if digest and length agree, at every level.
    """
    best = F.col("keep_id").asc_nulls_last() if keep == "smallest" else F.col("keep_id").desc_nulls_last()
    side_by_side = Window.partitionBy("run", "digest", "n_bytes").orderBy(best)
    entries = side_by_side.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    while True:
        last_run //= FAN_IN
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        runs = runs.withColumns({"place": F.row_number().over(side_by_side), "group_size": F.sum("group_size").over(entries)}).where("place = 1").drop("place")
        if last_run == 0:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of each group of identical texts.

    One row per input row: doc_id, keep_id (the smallest or, with
    ``keep="largest"``, the largest id of the group), group_size, kept,
    text_sha256.  Null texts count as empty and are copies of each other.
    Rows that share an id and a text are one document, kept or dropped
    together, and each counts in group_size.  A null id never wins over
    another; a group with null ids only keeps them all.  Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    first = {"smallest": F.min, "largest": F.max}[keep]
    checkpoint_root(docs.sparkSession)
    digests = text_digests(docs, id_col, text_col).withColumn("run", F.spark_partition_id()).checkpoint()
    last_run = digests.agg(F.max("run")).first()[0] or 0
    # Copies within a partition are one entry of its run from the start, so no digest is ever met by more than a few entries.
    runs = digests.groupBy("run", "digest", "n_bytes").agg(first("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = merge_runs(runs, last_run, keep)
    # A hot digest fills one partition of the documents' side of this join; adaptive execution splits it.
    return digests.drop("run").join(groups, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they were, without the copies that :func:`exact_duplicates` drops.

    The join asks for the dropped documents, which are the fewer: Spark
    broadcasts them if they are small enough and shuffles otherwise.  Nulls,
    empty texts and repeated rows are treated as there.
    """
    dropped = exact_duplicates(docs, keep, id_col, text_col).where("NOT kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha256"))
    return rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha256") == F.col("text_sha256")), "left_anti").select("row.*")
