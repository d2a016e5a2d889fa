"""Token counts, BPE encoding and packing against the tokenizer libraries."""

import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from freightlens.llm import byte_bpe, packing, token_counts
from freightlens.llm.vocabulary import read_vocabulary, tokenizer_path

JSON, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def encode():
    library = Tokenizer.from_file(tokenizer_path(JSON))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark, sf001, odd_docs):
    return odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000", "text"))


def test_counts_equal_library(documents, encode):
    rows = token_counts.token_counts(documents, tokenizer_path(JSON), 512).collect()
    expected = Counter((r.doc_id, len((r.text or "").encode()), n := len(encode(r.text)), n > 512) for r in documents.collect())
    assert Counter(map(tuple, rows)) == expected


def test_encoding_equals_library_and_decodes(documents):
    path = tokenizer_path(RANKS)
    encode = read_vocabulary(path).piece_encoder()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, path), path).collect()
    expected = Counter((r.doc_id, byte_bpe.packed(encode(r.text or "")), (r.text or "").encode()) for r in documents.collect())
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in rows) == expected


def test_backtracking_equals_merging_by_rank():
    encoder = byte_bpe.BacktrackingEncoder(read_vocabulary(tokenizer_path(RANKS)))
    for piece in ("abcabcabc", " unbelievableness", "\x00\xff\xfe", "zzzzzzzzzzzzzzzzz", " thntterinouldtheing"):
        assert [encoder.text[i] for i in encoder.encode(piece)] == encoder.merge(piece)


def test_packing_covers_every_token_once(documents, encode):
    rows = packing.pack_documents(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_path(JSON)).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and r.length > 0
    assert set(pieces) == set(texts) - {None}
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.start)
        whole = b"".join(bytes(r.ids) for r in own)
        assert zlib.crc32(whole) == zlib.crc32(byte_bpe.packed([*encode(texts[doc_id]), 0]))
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(whole) // 4}
    fills = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        fills.append(sum(n for _, n in parts))
    assert max(fills) <= 1024 and sum(n < 1024 for n in fills) <= documents.rdd.getNumPartitions() + 8


def test_differencing_gives_near_equal_windows():
    sizes = [8, 7, 6, 5, 4]
    windows = packing.difference([(i, 0, n) for i, n in enumerate(sizes)], 2)
    assert sorted(sum(p[-1] for p in w) for w in windows) in ([14, 16], [15, 15])
    full, rest = packing.fill_windows([(i, 0, 700) for i in range(10)], 1000)
    assert [sum(p[-1] for p in w) for w in full] == [1000] * 7 and not rest


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(empty, tokenizer_path(JSON), 512).count() == 0
    assert byte_bpe.encode_texts(empty, tokenizer_path(RANKS)).count() == 0
    assert packing.pack_documents(empty, tokenizer_path(JSON)).count() == 0
