"""Mix sources to target weights: how often each document enters which shard of a training mixture.

The documents of a source are dealt to blocks by a hash, which shuffles them.
A source that is to give more than it has is walked again from its first
block; the last block of a source's quota is cut to reach the quota exactly.
So a source gives a number of whole blocks, known before any document moves.

A splitting tree shares these blocks out among the shards.  At its root lie
the block counts of all sources.  Every node deals its counts to its two
halves by a multivariate hypergeometric draw, as if all blocks had been
shuffled and the first half taken.  The halves' counts add up exactly, so
each shard takes a range of each source's blocks that no other shard takes.
Any task can walk from the root to its own shard: the draws depend on the
seed and the node only.  Within a shard the documents are shuffled by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import run_folder
from freightlens.sources.store import stage

#: Words per block and per shard of the mixture (about 0.5 and 100 MB of text).
BLOCK_WORDS = 1 << 17
SHARD_WORDS = 1 << 24
#: Blocks per source are no more than this; those of very large sources hold more words.
MOST_BLOCKS = 1 << 20
#: The plan of a mixture is made in one place, a few dozen bytes per source.
MOST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    """Words, separated by ASCII white space, of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[int], share: Fraction, laps: int) -> list[Fraction]:
    """Split ``share`` of all words among the sources by weight, none over ``laps`` times its size.

    What is over a source's limit goes to the others by weight.  The sources
    that reach their limit first are settled first, which leaves the rest
    with the final level per weight.
    """
    left, weight, targets = share * sum(sizes), sum(weights), [Fraction(0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: Fraction(sizes[i], weights[i])):
        targets[i] = min(Fraction(laps * sizes[i]), left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def source_plan(docs: DataFrame, weights: Sequence[int], share: Fraction, laps: int, block_words: int) -> DataFrame:
    """A row per source: number, source, source_size, target, full laps over its blocks, words of the last lap, blocks.

    Sources are numbered in the order of their names, a null name last, and
    take the ``weights`` in turn.
    """
    found = docs.groupBy("source").agg(F.sum("size"), F.count("*")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: give the small ones a common name")
    found.sort(key=lambda r: (r[0] is None, r[0]))
    sizes = [size for _, size, _ in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, laps)
    # A document counts as a word more than it has, so that a block of empty ones is no larger than others.
    rows = [(i, name, size, float(target), *divmod(round(target), size or 1), min(1 + (size + docs_of) // block_words, MOST_BLOCKS))
            for i, ((name, size, docs_of), target) in enumerate(zip(found, targets))]
    name_type = docs.schema["source"].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        rows, f"number int, source {name_type}, source_size long, target double, full_laps long, last_lap long, blocks long")


def block_draws(placed: DataFrame) -> DataFrame:
    """Every time that a block is taken: number, block, lap, words in the block, words taken, place among its source's draws."""
    blocks = placed.groupBy("number", "block", "full_laps", "last_lap").agg(F.sum("size").alias("words")).where("words > 0")
    source = Window.partitionBy("number")
    before = F.coalesce(F.sum("words").over(source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid_out = blocks.select("*", before.alias("before"), F.row_number().over(source.orderBy("block")).alias("rank"), F.count("*").over(source).alias("all"))
    laps = laid_out.withColumn("lap", F.explode(F.sequence(F.lit(0).cast("long"), "full_laps")))
    taken = F.when(F.col("lap") < F.col("full_laps"), F.col("words")).otherwise(F.least("words", F.col("last_lap") - F.col("before")))
    return laps.select("number", "block", "lap", "words", taken.alias("taken"), (F.col("lap") * F.col("all") + F.col("rank") - 1).alias("draw")).where("taken > 0")


def shard_shares(counts: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """By source, the first draw that goes to ``shard`` and how many do: the walk from the tree's root to its leaf."""
    low, high, first = 0, shards, np.zeros_like(counts)
    while high - low > 1:
        middle = (low + high) // 2
        draws = np.random.default_rng([seed, low, high])
        left = draws.multivariate_hypergeometric(counts, counts.sum() * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            counts, first, low = counts - left, first + left, middle
    return first, counts


def dealt_draws(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """The draws with the shard that each goes to."""
    found = dict(map(tuple, draws.groupBy("number").count().collect()))
    numbers = np.array(sorted(found), np.int32)
    counts = np.array([found[n] for n in numbers.tolist()], np.int64)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, own = shard_shares(counts, shards, shard, seed)
                some = own > 0
                yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), shard)), pa.array(numbers[some]), pa.array(first[some]),
                                                  pa.array((first + own - 1)[some])], ["shard", "number", "first", "last"])

    ranges = draws.sparkSession.range(shards).mapInArrow(leaves, "shard long, number int, first long, last long")
    return draws.join(ranges.select("shard", "number", F.explode(F.sequence("first", "last")).alias("draw")), ["number", "draw"])


def cuts(placed: DataFrame, draws: DataFrame) -> DataFrame:
    """Where blocks are taken in part: documents below cut_key are taken whole, one at it gives cut_words, others nothing.

    Rows with the same key are repeats of each other and give equal shares.
    """
    parts = draws.where("taken < words").select("number", "block", "lap", "taken")
    keys = placed.join(parts, ["number", "block"]).groupBy("number", "block", "lap", "taken", "key").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("number", "block", "lap").orderBy("key"))
    reached = keys.withColumn("upto", upto).where("taken <= upto AND taken > upto - size")
    return reached.select("number", "block", "lap", F.col("key").alias("cut_key"),
                          F.floor((F.col("taken") - F.col("upto") + F.col("size")) / F.col("rows")).alias("cut_words"))


def mix_sources(docs: DataFrame, weights: Sequence[int], share: Fraction, laps: int = 2, seed: int = 0, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """How a mixture of ``share`` times all words takes from every document.

    One row per input row: row (all input columns, as a struct), source_size,
    target (the words its source is to give) and draws, an array of (shard,
    place, words), empty for a document that is left out and never longer
    than ``laps``.  Documents are taken whole but for one of each source, cut
    to reach the target.  A null source is a source of its own; a document
    without words, its size null included, is never drawn; rows that agree in
    id and size may share a cut.  Equal input gives equal output, however it is
    partitioned.  ``docs`` is read several times, so its sizes should be stored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.coalesce(size_col, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), id_col, size_col).alias("key"))
    plan = source_plan(rows, weights, share, laps, block_words)
    known = rows.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = known.withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    draws = stage(spark, block_draws(placed), run_folder(spark, "mixture"))
    shards = max(1, -(-(draws.agg(F.sum("taken")).first()[0] or 0) // shard_words))
    lots = dealt_draws(draws, shards, seed).join(cuts(placed, draws), ["number", "block", "lap"], "left")
    lots = lots.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("lap", "shard", "cut_key", "cut_words"))).alias("lots"))

    def drawn(lot: Column) -> Column:
        cut = F.when(F.col("key") == lot["cut_key"], F.least("size", lot["cut_words"])).when(F.col("key") > lot["cut_key"], 0)
        words = F.when(lot["cut_key"].isNull() | (F.col("key") < lot["cut_key"]), F.col("size")).otherwise(cut)
        return F.struct(lot["shard"].alias("shard"), F.xxhash64(F.lit(seed), lot["lap"], "key").alias("place"), words.alias("words"))

    taken = F.filter(F.transform(F.coalesce("lots", F.array()), drawn), lambda draw: draw["words"] > 0)
    return placed.join(lots, ["number", "block"], "left").select("row", "source_size", "target", taken.alias("draws"))


def shuffled_shards(mixed: DataFrame) -> DataFrame:
    """The mixture itself: shard, words and row, a shard's rows together and in shuffled order, ready to be written."""
    drawn = mixed.select("row", F.explode("draws").alias("draw")).select("draw.shard", "draw.place", "draw.words", "row")
    return drawn.repartition("shard").sortWithinPartitions("shard", "place").drop("place")
