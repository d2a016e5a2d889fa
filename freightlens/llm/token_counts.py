"""Token counts of whole texts by a two-tier lookup, without shuffling a single token.

The first tier is a broadcast table of token counts for frequent words: every
vocabulary entry that is itself a word, since BPE training gave the frequent
words entries of their own.  A word that is not in it is encoded once by the
worker that meets it and kept in that worker's own bounded cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.vocabulary import ByteLevelVocabulary, WordCache, read_vocabulary, split_words


def frequent_word_lengths(vocabulary: ByteLevelVocabulary) -> dict[str, int]:
    """Tokens of each frequent word, keyed without the space that starts it."""
    encode = vocabulary.piece_encoder()
    words = (t[1:].decode() for t in vocabulary.ranks if t[:1] == b" " and _is_text(t))
    return {w: len(encode(" " + w)) for w in words}


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def token_counter(vocabulary: ByteLevelVocabulary, frequent: dict[str, int]):
    """A function from a text to its token count, backed by the frequent words and a cache of the others."""
    encode = vocabulary.piece_encoder()
    lengths = WordCache(lambda word: len(encode(" " + word)), known=frequent)

    def count(text: str) -> int:
        total = 0
        for part, special in vocabulary.special_parts(text):
            words = split_words(part)
            total += len(encode(words[0])) + sum(map(lengths.__getitem__, words[1:])) + (special is not None)
        return total

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row: doc_id, n_bytes, n_tokens, over_limit.  A null
    text counts as empty (0 tokens); repeated rows and null ids are kept as
    they are; other columns, whatever their names, are ignored.  Special
    strings inside a text count as one token, as the tokenizer has them by
    default.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent_word_lengths(vocabulary)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(*shared.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
