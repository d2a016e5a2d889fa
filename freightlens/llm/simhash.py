"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

Fingerprints of 64 bits within ``MAX_DISTANCE`` = 3 bits of each other differ
in at most one bit in one of their halves.  The anchors of a half are the
codewords of the Hamming code of length 31, whose covering radius is 1: every
pattern is at most one bit away from a codeword.  A fingerprint goes to every
anchor within the covering radius plus the half's threshold, two bits in all.
Two near fingerprints then meet at the anchor closest to one of them.

Only distinct fingerprints are compared, so copies cost nothing.  An anchor
with many fingerprints is compared in blocks, each pair of blocks in a group
of its own, and a group reports links that connect what belongs together, not
every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.components import components
from freightlens.session import checkpoint_root

MAX_DISTANCE = 3
SEED = 42
BLOCK = 4096
HASHES_AT_ONCE = 1 << 16
CODE_LENGTH = 31
CODE_MASK = (1 << CODE_LENGTH) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text in UTF-8, as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        some = hashes[start:start + HASHES_AT_ONCE, None].view(np.uint8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (long) of every text; null counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), simhash(text).alias("fingerprint"))


def anchor_flips() -> np.ndarray:
    """By syndrome, the bits to flip in a 31-bit pattern for all codewords within two bits (0: the pattern itself).

    The syndrome is the exclusive or of the positions, from 1, of the bits
    that are set; codewords have syndrome 0.
    """
    bit = lambda position: 1 << (position - 1) if position else 0
    flips = np.zeros((CODE_LENGTH + 1, (CODE_LENGTH + 1) // 2), np.int64)
    for syndrome in range(1, CODE_LENGTH + 1):
        flips[syndrome] = [bit(i) | bit(i ^ syndrome) for i in range(CODE_LENGTH + 1) if i < i ^ syndrome]
    return flips


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) for every anchor that a fingerprint goes to."""
    flips, out = anchor_flips(), []
    for half in range(2):
        part = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & CODE_MASK
        syndrome = np.zeros(len(part), np.int64)
        for k in range(5):
            checked = sum(1 << (i - 1) for i in range(1, CODE_LENGTH + 1) if i >> k & 1)
            syndrome |= (np.bitwise_count(part & checked) & 1).astype(np.int64) << k
        anchor = (part[:, None] ^ flips[syndrome]) | half << CODE_LENGTH
        wanted = np.ones(anchor.shape, bool)
        wanted[syndrome == 0, 1:] = False  # a codeword has no other within two bits
        out.append((anchor[wanted], np.broadcast_to(prints[:, None], anchor.shape)[wanted]))
    return np.concatenate([a for a, _ in out]), np.concatenate([p for _, p in out])


def connect(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links between the fingerprints of a group that connect all within ``distance`` of each other, at most one each."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield from zip(repeat(one), found)


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, 3 at most, of each other."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances up to {MAX_DISTANCE} bits")

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*map(pa.array, anchors_of(batch.column(0).to_numpy()))], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)  # of the group that the next batch may continue
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
            starts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            done = starts[-1] if len(starts) else 0
            held = rows[done:]
            yield from linked(np.split(rows[:done, 2], starts[:-1]) if done else [])
        yield from linked([held[:, 2]])

    def linked(groups: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = [link for group in groups for link in connect(group, distance)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    at_anchor = prints.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long").selectExpr(
        "anchor", "fingerprint", "count(*) OVER (PARTITION BY anchor) AS members").where("members > 1")
    # Members of a full anchor fall into blocks; each meets its own block and every other one.
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.hash("fingerprint"), blocks)
    met = at_anchor.select("anchor", "fingerprint", blocks.alias("blocks"), own.alias("own")).select(
        "anchor", "fingerprint", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    grouped = met.select("anchor", pair.alias("pair"), "fingerprint").repartition("anchor", "pair")
    return grouped.sortWithinPartitions("anchor", "pair").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near-identical texts that every document belongs to.

    One row per input row: doc_id, fingerprint (long), component_id (the
    smallest doc_id reachable over links between fingerprints with at most
    ``distance`` differing bits).  A text without words, null included, has
    fingerprint 0 and is linked like any other.  Repeated rows stay; null ids
    take the component's smallest id; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct, distance)).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents, all columns as they were, with one left of each group of near duplicates: the smallest id.

    A document is told by id and text, so different texts may share an id.
    Of rows that agree in both one stays.  A null id never wins over another.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle_words, distance, "key", "text")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    left = rows.join(found.where("doc_id <> component_id").select("doc_id"), F.col("key").eqNullSafe(F.col("doc_id")), "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left.select("row.*")
    # Only the texts of repeated rows are shuffled.
    again = F.col("key").eqNullSafe(F.col("doc_id"))
    return left.join(repeated, again, "left_anti").union(left.join(repeated, again, "left_semi").dropDuplicates(["key"])).select("row.*")
