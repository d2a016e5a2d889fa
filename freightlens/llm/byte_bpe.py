"""Byte-level BPE encoding by longest matches and backtracking, and decoding.

BPE's result for a piece is the only sequence of tokens in which every two
neighbours are *compatible*: merging the bytes of the two by rank gives just
these two tokens again.  So the encoder takes the longest vocabulary match at
each position from an automaton, and where it does not fit its neighbour, the
next shorter one, stepping back when none is left.  A position that failed
once never needs a second try, which keeps the search linear in the length of
the piece.

Bytes are written as Latin-1 characters, since the automaton works on text.
"""

from __future__ import annotations

import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.vocabulary import PIECE_PATTERN, ByteLevelVocabulary, WordCache, read_vocabulary, split_words

MEMO_PAIRS = 300_000


class BacktrackingEncoder:
    """Encodes single pieces with the ranks of one vocabulary."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        import ahocorasick

        self.rank = {token.decode("latin-1"): i for token, i in vocabulary.ranks.items()}
        self.text = {i: token for token, i in self.rank.items()}
        self.size = {i: len(token) for token, i in self.rank.items()}
        self.shorter = {i: self.longest_prefix(token) for token, i in self.rank.items()}
        self.matches = ahocorasick.Automaton()
        for token, i in self.rank.items():
            self.matches.add_word(token, i)
        self.matches.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def longest_prefix(self, token: str) -> int | None:
        """The longest token that ``token`` starts with, other than itself."""
        return next((self.rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.rank), None)

    def merge(self, piece: str) -> list[str]:
        """Merge neighbours by lowest rank, leftmost first, until none merge: BPE as it is defined."""
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens may stand side by side; remembered in ``fits``."""
        if len(self.fits) >= MEMO_PAIRS:
            self.fits.clear()
        a, b = self.text[left], self.text[right]
        fit = self.fits[left, right] = self.merge(a + b) == [a, b]
        return fit

    def encode(self, piece: str) -> list[int]:
        """The token ids of one piece, given as Latin-1 characters."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        longest, known, size, shorter = self.matches.iter_long, self.fits.get, self.size, self.shorter
        path, dead, at, end = [], set(), 0, len(piece)
        ahead = longest(piece)  # the longest matches, one after the other
        token, taken = next(ahead)[1], True
        while True:
            if token is None:  # nothing fits here: give up the last token for a shorter one
                dead.add(at)
                token, taken = path.pop(), False
                at -= size[token]
                token = shorter[token]
                continue
            after = at + size[token]
            fit = after not in dead
            if fit and path:
                fit = known((path[-1], token))
                if fit is None:
                    fit = self.compatible(path[-1], token)
            if not fit:
                token, taken = shorter[token], False
                continue
            path.append(token)
            if after == end:
                return path
            if not taken:
                ahead, taken = longest(piece, after), True
            at, token = after, next(ahead)[1]


def text_encoder(vocabulary: ByteLevelVocabulary):
    """A function from a text to its token ids, packed as little-endian unsigned 32-bit integers."""
    import regex

    pieces = regex.compile(PIECE_PATTERN).findall
    encoder = BacktrackingEncoder(vocabulary)
    whole = {token: packed([i]) for token, i in encoder.rank.items()}.get

    def encode(text: str) -> bytes:
        latin = (piece if piece.isascii() else piece.encode().decode("latin-1") for piece in pieces(text))
        return b"".join([whole(piece) or packed(encoder.encode(piece)) for piece in latin])

    words = WordCache(lambda word: encode(" " + word))

    def encode_text(text: str) -> bytes:
        first, *rest = split_words(text)
        return encode(first) + b"".join(map(words.__getitem__, rest))

    return encode_text


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    values = array.array("I", ids)
    if values.itemsize != 4:
        raise RuntimeError("this platform's unsigned int is not 32 bits wide")
    return values.tobytes()


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: doc_id, ids (binary, little-endian unsigned 32-bit integers).

    One row per input row.  A null text is encoded as an empty one, to empty
    ids; repeated rows and null ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = text_encoder(shared.value)
        for texts in batches:
            yield pa.array([encode_text(text.as_py()) for text in texts], pa.binary())

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.coalesce(F.col(text_col), F.lit(""))).alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for (null ids: no bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = {i: token for token, i in shared.value.ranks.items()}
        for rows in batches:
            yield pa.array([b"".join(map(token_bytes.__getitem__, memoryview(ids.as_py() or b"").cast("I"))) for ids in rows], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))
