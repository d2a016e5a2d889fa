"""Exact and near copies, archives and conversations against plain Python versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from freightlens.llm import chat_format, exact_dedup, simhash, warc
from freightlens.session import run_folder


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(odd_docs, keep):
    groups = defaultdict(list)
    rows = odd_docs.collect()
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    choose = {"smallest": min, "largest": max}[keep]
    expected = Counter()
    for r in rows:
        ids = groups[r.text or ""]
        kept = choose((i for i in ids if i is not None), default=None)
        expected[r.doc_id, kept, len(ids), r.doc_id == kept, hashlib.sha256((r.text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(odd_docs, keep).collect())) == expected
    left = exact_dedup.drop_duplicates(odd_docs, keep)
    assert left.columns == odd_docs.columns and {r.text or "" for r in left.collect()} == set(groups)


def test_runs_merge_over_several_rounds(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "cast(id % 7 AS string) AS text").repartition(40)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert {(r.keep_id, r.doc_id % 7) for r in rows} == {(i, i) for i in range(7)} and sum(r.kept for r in rows) == 7


def test_copies_are_dropped_whatever_the_columns_are_called(spark):
    rows = [(1, "a", 1, "x"), (2, "a", 2, "y"), (3, None, 3, "z"), (4, "", 4, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped_id int, text_sha256 string").selectExpr("*", "5 AS row", "6 AS key", "7 AS root")
    for drop in (exact_dedup.drop_duplicates, simhash.drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3] and drop(docs.limit(0)).count() == 0
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def brute_fingerprint(text, k=3):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    rows = simhash.fingerprints(odd_docs, 3).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in rows) == Counter((r.doc_id, brute_fingerprint(r.text or "")) for r in odd_docs.collect())


def test_links_reach_every_near_fingerprint(spark, monkeypatch):
    rng = np.random.default_rng(5)
    near = {0}
    for centre in [0, *rng.integers(0, 2**63, 40).tolist()]:
        for _ in range(25):
            value = centre
            for bit in rng.integers(0, 64, int(rng.integers(0, 5))).tolist():
                value ^= 1 << bit
            near.add(value)
    prints = np.array(sorted(near), np.uint64).view(np.int64)
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3).tolist():
            root[find(j)] = find(i)
    expected = defaultdict(set)
    for i, p in enumerate(prints.tolist()):
        expected[find(i)].add(p)
    frame = spark.createDataFrame([(p,) for p in prints.tolist()], "fingerprint long")
    for block in (4096, 8):  # the small one splits full anchors into blocks
        monkeypatch.setattr(simhash, "BLOCK", block)
        found = defaultdict(set)
        for r in simhash.components(simhash.links(frame)).collect():
            found[r.root] |= {r.node, r.root}
        assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_long_chains_become_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    rows = simhash.components(edges).collect()
    assert {r.root for r in rows} == {0} and len(rows) == 300


def test_near_duplicates_of_odd_rows(odd_docs, spark):
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert rows[0] == rows[1] == rows[2] == rows[3] == 0 and rows[4] == rows[5] == rows[6] == 4 and rows[8] == rows[9] == 8
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and not {1, 2, 3, 5, 6, 9} & {r.doc_id for r in left.collect()}


def test_near_copies_are_dropped_by_id_and_text(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(1, long), (5, long + " end"), (5, "another text under the same id"), (7, "a row that comes twice"), (7, "a row that comes twice"),
            (1, long + " fin"), (None, long), (8, None), (8, "")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, (r.text or "")[:9]) for r in left) == [(1, long[:9]), (5, "another t"), (7, "a row tha"), (8, "")]


def test_archives_round_trip(spark):
    long, odd = "p" * 1500, "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n" * 60  # what looks like record ends inside a payload
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", odd), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", long), (7, "u", long), (None, "u", "é" * 800)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS payload", "2 AS original").repartition(3)
    path = run_folder(spark, "test")
    warc.write_archives(warc.page_records(pages, "page_id", "url", "html"), path, archive_bytes=3000)
    got = Counter((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload))
                  for r in warc.read_archives(spark, path).collect())
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = page_id in (1, 2)
        expected[None if page_id is None else str(page_id), "revisit" if revisit else "response", "7" if revisit else None,
                 hashlib.sha1(payload).hexdigest(), len(payload), None if revisit else payload] += 1
    assert got == expected
    # An archive with revisits can be written anew: they find their payload again.
    again = run_folder(spark, "test")
    warc.write_archives(warc.read_archives(spark, path), again)
    assert warc.read_archives(spark, again).where("record_type = 'revisit' AND refers_to = '7'").count() == 2


def test_damaged_payloads_are_noticed(spark):
    pages = spark.createDataFrame([(i, "u", "page " * 300) for i in range(3)], "page_id long, url string, html string")
    path = run_folder(spark, "test")
    warc.write_archives(warc.page_records(pages, "page_id", "url", "html"), path)
    found = {r.record_id: (r.record_type, r.payload_digest, r.payload_bytes) for r in warc.verified_revisits(warc.read_archives(spark, path)).collect()}
    digest = hashlib.sha1(b"page " * 300).hexdigest()
    assert found == {"0": ("revisit", digest, 1500), "1": ("revisit", digest, 1500), "2": ("response", digest, 1500)}
    contents = [r.content for r in spark.read.format("binaryFile").load(path).collect()]
    whole = next(bytes(c) for c in contents if b"page page" in c)
    assert list(warc.parse_archive(whole))
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_archive(whole.replace(b"page page", b"page pagE", 1)))  # damaged on purpose
    empty = run_folder(spark, "test")
    warc.write_archives(warc.page_records(pages.limit(0), "page_id", "url", "html"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_conversations_round_trip(spark):
    template = chat_format.ChatTemplate()
    # Texts made up for the test, full of control strings.
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", control), (1, 2, "assistant", f"␛1{control}␛0␛"), (2, 0, "assistant", "first"), (2, 1, "user", None),
            (3, 5, None, "<<s>s>"), (3, 5, "role\nwith <s>", ""), (None, 0, "user", "a"), (None, 1, "assistant", "b")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS key", "2 AS position").repartition(4)
    formatted = chat_format.format_chats(chats, template)
    for r in formatted.collect():
        assert not any(c in r.segments[1].text for c in template.control)
    got = {r.conv_id: r for r in chat_format.read_chats(formatted, template).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        trained = "".join(t for role, t in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(trained)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert {c: got[c].valid for c in got} == {1: True, 2: False, 3: False, None: True}
    assert chat_format.read_chats(chat_format.format_chats(chats.limit(0))).count() == 0
