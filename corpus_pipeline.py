"""From raw documents to packed training windows: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame
with the columns of ``docs``, the last one the packed pieces.  :func:`run`
writes every stage's result and starts the next from the stored rows, so a
lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import exact_dedup, packing, quality_rules, secret_scan, simhash
from freightlens.llm.queries import SHINGLE_WORDS, WINDOW_TOKENS, table
from freightlens.llm.vocabulary import tokenizer_path
from freightlens.session import run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group with the same text, the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies, the smallest id."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS)


def mask_credentials(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials inside the texts; every document stays."""
    return secret_scan.mask_secrets(docs, size_col="n_chars" if "n_chars" in docs.columns else None)


def pack_windows(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the tokens of the remaining documents into training windows."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), WINDOW_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_credentials),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base`` and return the packed pieces."""
    docs, folder = table(spark, base, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
