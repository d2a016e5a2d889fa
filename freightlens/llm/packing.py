"""Pack token sequences of fixed length from whole documents, with next to no padding.

Every task packs the documents it reads; nothing is shuffled.  Stretches of a
document that fill a window alone are written at once.  The rests wait until a
few windows' worth has gathered and are then spread over windows by multiway
differencing (Karmarkar-Karp): partial partitions with opposing imbalances are
merged, largest against smallest, which leaves near-equal windows.  While a
window exceeds the capacity the count of windows rises.  Then the emptiest
windows are cut up to fill the gaps of the others, and what is left over waits
for the next documents.
"""

from __future__ import annotations

import array
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.vocabulary import ByteLevelVocabulary, WordCache, read_vocabulary, split_words

BATCH_WINDOWS = 96
FIRST_SEQUENCE_BITS = 40


def id_encoder(vocabulary: ByteLevelVocabulary):
    """A function from a text to its token ids, packed as little-endian unsigned 32-bit integers."""
    encode = vocabulary.piece_encoder()
    pack = lambda ids: array.array("I", ids).tobytes()
    words = WordCache(lambda word: pack(encode(" " + word)))

    def encode_text(text: str) -> bytes:
        out = []
        for part, special in vocabulary.special_parts(text):
            first, *rest = split_words(part)
            out += [pack(encode(first)), *map(words.__getitem__, rest)]
            if special is not None:
                out.append(pack([special]))
        return b"".join(out)

    return encode_text


def difference(pieces: list[tuple], count: int) -> list[list[tuple]]:
    """Spread pieces, each ending in its length, over at most ``count`` near-equal windows.

    A partial partition is a list of (sum, pieces), largest first, without
    its empty windows.  The two with the largest differences between their
    fullest and emptiest window are merged until one is left.
    """
    entry = lambda parts, n: (-(parts[0][0] - (parts[-1][0] if len(parts) == count else 0)), n, parts)
    heap = [entry([(p[-1], [p])], n) for n, p in enumerate(pieces)]
    heapq.heapify(heap)
    n = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = count - len(b)  # so many windows of a meet an empty one of b
        met = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[alone:], reversed(b))]
        free = b[:len(b) - len(met)]
        merged = sorted([*a[:alone], *met, *free], key=lambda x: -x[0])
        heapq.heappush(heap, entry(merged, n := n + 1))
    return [members for _, members in heap[0][2]] if heap else []


def fill_windows(pieces: list[tuple], capacity: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows made of ``pieces`` (doc, start, length), and the pieces of the one that is not full."""
    length = lambda window: sum(p[-1] for p in window)
    count = max(1, -(-length(pieces) // capacity))
    windows = difference(pieces, count)
    while any(length(w) > capacity for w in windows):
        count += max(1, count // 16)
        windows = difference(pieces, count)
    windows.sort(key=length)
    loose: list[tuple] = []  # pieces of the windows that are cut up
    full = []
    while windows:
        window = windows.pop()
        gap = capacity - length(window)
        while gap:
            if not loose and not windows:
                return full, window
            if not loose:
                loose = windows.pop(0)
            doc, start, size = loose.pop()
            window.append((doc, start, min(size, gap)))
            if size > gap:
                loose.append((doc, start + gap, size - gap))
            gap -= min(size, gap)
        full.append(window)
    if length(loose) > capacity:
        raise AssertionError("a window that was cut up held more than the capacity")
    return full, loose


def packed_rows(batches: Iterator[tuple[list, list]], encode, end: bytes, capacity: int, first: int) -> Iterator[list[tuple]]:
    """Rows (doc, start, length, ids, doc tokens, sequence, offset), a list per input batch."""
    sequence, waiting = first, []
    held: dict[int, tuple] = {}  # ids of the documents with waiting pieces

    def rows_of(window: list[tuple]) -> Iterator[tuple]:
        nonlocal sequence
        offset = 0
        for doc, start, size in window:
            doc_id, ids = held[doc]
            yield doc_id, start, size, ids[4 * start:4 * (start + size)], len(ids) // 4, sequence, offset
            offset += size
        sequence += 1

    def settle() -> Iterator[tuple]:
        nonlocal waiting, held
        full, waiting = fill_windows(waiting, capacity)
        for window in full:
            yield from rows_of(window)
        held = {doc: held[doc] for doc, _, _ in waiting}

    number = gathered = 0
    for doc_ids, texts in batches:
        rows = []
        for doc_id, text in zip(doc_ids, texts):
            ids = encode(text or "") + end
            held[number], size = (doc_id, ids), len(ids) // 4
            for start in range(0, size - capacity + 1, capacity):
                rows += rows_of([(number, start, capacity)])
            if size % capacity:
                waiting.append((number, size - size % capacity, size % capacity))
                gathered += size % capacity
            else:
                del held[number]
            number += 1
            if gathered >= BATCH_WINDOWS * capacity:
                rows += settle()
                gathered = sum(p[-1] for p in waiting)
        yield rows
    if waiting:
        rows = [*settle()]
        yield rows + [*rows_of(waiting)] if waiting else rows


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, each document ended by ``end_id``, into sequences of ``capacity`` tokens.

    One row per piece: doc_id, start (tokens of its document before it),
    length, ids (binary, little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in the sequence.  Only the last sequence of each
    task can be shorter than ``capacity``.  A null or empty text is a
    document of one token, the end id.  Each row is a document of its own,
    also when its id is null or repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(shared.value)
        end = array.array("I", [end_id]).tobytes()
        first = TaskContext.get().partitionId() << FIRST_SEQUENCE_BITS
        kind = None

        def columns() -> Iterator[tuple[list, list]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield batch.column(0).to_pylist(), batch.column(1).to_pylist()

        for rows in packed_rows(columns(), encode, end, capacity, first):
            if rows:
                kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
