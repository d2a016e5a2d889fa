"""Vector codes, clusters and source mixing against plain versions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from freightlens.llm import mixing, vector_clusters, vector_codes


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Vectors made up for the tests: clusters, copies, ties, unusable ones, a null id, and columns named like results."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] * (i % 3) + rng.normal(size=64) * 0.2).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[5][1]) for i in range(400)] + [(7, rows[7][1]), (None, rows[8][1]), (4000, [0.5] * 64), (4001, [-0.5] * 64)]
    nan, infinite = [float("nan")] + [0.0] * 63, [float("-inf")] + [0.0] * 63
    rows += [(5000, None), (5001, nan), (5002, infinite), (5003, [None] + [0.0] * 63), (5004, []), (5005, [1.0] * 16), (5006, [1.0] * 63)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, code int, cluster string").repartition(3)


def usable(frame, scale):
    """(ids, integer vectors) of the vectors with 64 finite components."""
    rows = [r for r in frame.collect() if r.embedding and len(r.embedding) == 64 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return [r.vec_id for r in rows], np.floor(np.array([r.embedding for r in rows]) * scale).astype(np.int64)


def lloyd(points, centres, rounds):
    """Centres and nearest ones after some rounds, each point compared with every centre."""
    near = lambda: ((points[:, None] - centres) ** 2).sum(-1)
    for _ in range(rounds):
        groups = near().argmin(1)
        centres = np.array([points[groups == k].sum(0) // max(1, (groups == k).sum()) if (groups == k).any() else c for k, c in enumerate(centres)])
    return centres, near().argmin(1), near().min(1)


def test_vector_codes_equal_plain_lloyd(odd_vectors):
    found, codebooks = vector_codes.compress_vectors(odd_vectors, rounds=3)
    ids, points = usable(odd_vectors, 4096)
    first = np.lexsort((*points.T[::-1], [10**9 if i is None else i for i in ids]))[:16]
    parts = [lloyd(part, part[first], 3) for part in np.split(points, 8, axis=1)]
    assert all((book == centres).all() for book, (centres, _, _) in zip(codebooks, parts))
    expected = Counter(zip(ids, (bytes(map(int, codes)) for codes in zip(*(p[1] for p in parts))), sum(p[2] for p in parts).tolist()))
    assert Counter((r.row.vec_id, bytes(r.code), r.error) for r in found.collect()) == expected


def test_most_points_are_settled_by_whole_balls():
    rng = np.random.default_rng(1)
    entries = rng.integers(-5000, 5000, (16, 8))
    points = entries[rng.integers(0, 16, 6000)] + rng.integers(-60, 60, (6000, 8))
    tree, order = vector_codes.CoverTree.build(points)
    assert (tree.points == points[order]).all() and len(tree.assign(entries)[2]) < 600
    assert (tree.nearest(entries) == ((tree.points[:, None] - entries) ** 2).sum(-1).argmin(1)).all()
    assert tree.entry_sums(entries)[:, 0].sum() == 6000 and (tree.entry_sums(entries)[:, 1:].sum(0) == points.sum(0)).all()


def test_tree_of_near_points_far_from_the_origin():
    points = np.random.default_rng(0).integers(0, 3, (1500, 8)) + (1 << 27) - 5
    tree, order = vector_codes.CoverTree.build(points)
    nearest = ((points[order][:, None] - points[:16]) ** 2).sum(-1).argmin(1)
    assert (tree.points == points[order]).all() and (tree.nearest(points[:16]) == nearest).all()


def test_clusters_equal_plain_lloyd(odd_vectors):
    import hashlib

    found, centroids = vector_clusters.cluster_vectors(odd_vectors, rounds=3)
    ids, points = usable(odd_vectors, 256)
    place = lambda i: "~" if ids[i] is None else hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest()
    first = sorted(range(len(ids)), key=lambda i: (place(i), points[i].tolist()))[:40]
    centres, groups, distances = lloyd(points, points[first], 3)
    assert (centroids == centres).all()
    assert Counter((r.row.vec_id, r.cluster, r.distance) for r in found.collect()) == Counter(zip(ids, groups.tolist(), distances.tolist()))


def test_few_or_no_vectors(odd_vectors):
    for few, n in ((odd_vectors.where("vec_id < 3"), 3), (odd_vectors.where("vec_id >= 5000"), 0), (odd_vectors.limit(0), 0)):
        codes, codebooks = vector_codes.compress_vectors(few.where("vec_id <> 5005"), rounds=1)
        clusters, centroids = vector_clusters.cluster_vectors(few, rounds=1)
        assert codes.count() == clusters.count() == codebooks.shape[1] == len(centroids) == n


def test_targets_fill_up_by_weight():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], Fraction(3, 2), 2) == [200, Fraction(250, 3), Fraction(500, 3)]
    assert mixing.source_targets([10, 1000, 0], [3, 1, 2], Fraction(3, 2), 2) == [20, 1495, 0] and mixing.source_targets([0], [3], Fraction(3, 2), 2) == [0]


@pytest.fixture(scope="module")
def sized(spark):
    """Sizes made up for the tests: a hot source, a null one, one of a single long document, empty documents, repeated rows."""
    rng = np.random.default_rng(4)
    rows = [(i, ["hot", "b", None, "é", "hot"][i % 5], int(n)) for i, n in enumerate(rng.integers(0, 400, 3000))]
    rows += [(5000, "one", 90_000), (5001, "none", 0), (5002, "none", None), rows[1], rows[1], (None, "b", 50), (None, "b", 50)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, size long, block int, words int")


def test_mixture_meets_its_targets(sized):
    mix = lambda docs: mixing.mix_sources(docs, (3, 1, 2), Fraction(3, 2), block_words=500, shard_words=50_000)
    rows = mix(sized.repartition(3)).collect()
    key = lambda r: str((r.row, r.source_size, r.target, r.draws))
    assert len(rows) == sized.count() and sorted(map(key, rows)) == sorted(map(key, mix(sized.repartition(7)).collect()))
    taken, targets, shards = Counter(), {}, defaultdict(Counter)
    for r in rows:
        assert all(0 < draw.words <= r.row["size"] for draw in r.draws) and len(r.draws) <= 2
        targets[r.row.source] = r.target
        for draw in r.draws:
            taken[r.row.source] += draw.words
            shards[draw.shard][r.row.source] += draw.words
    assert all(abs(taken[source] - target) <= 2 for source, target in targets.items())
    # Each shard is a mixture of its own: no source is far from its share of it (the long document is a block that no shard can divide).
    rest = {source: taken[source] / (taken.total() - taken["one"]) for source in ("hot", "b", "é", None)}
    whole = [shard for shard in shards.values() if not shard["one"]]
    assert len(whole) > 10 and all(share / 2 < shard[source] / shard.total() < 2 * share for shard in whole for source, share in rest.items())


def test_shards_share_out_every_draw_once():
    counts = np.array([1000, 1, 0, 37])
    leaves = [mixing.shard_shares(counts, 7, shard, 5) for shard in range(7)]
    assert (sum(own for _, own in leaves) == counts).all()
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(leaves, leaves[1:])) and (leaves[0][0] == 0).all()
    assert all(abs(own.sum() - counts.sum() / 7) <= 2 for _, own in leaves)


def test_shards_are_written_together_and_shuffled(sized):
    mixed = mixing.mix_sources(sized, (1,), Fraction(1), block_words=2000, shard_words=50_000)
    places = defaultdict(set)
    rows = mixing.shuffled_shards(mixed).selectExpr("spark_partition_id() AS task", "shard", "words", "row.doc_id").collect()
    for r in rows:
        places[r.shard].add(r.task)
    assert all(len(tasks) == 1 for tasks in places.values()) and abs(sum(r.words for r in rows) - sum(r["size"] or 0 for r in sized.collect())) < 6
    ids = [r.doc_id for r in rows if r.shard == 0 and r.doc_id is not None]
    assert ids != sorted(ids)


def test_empty_mixture_and_words(spark, sized):
    assert mixing.mix_sources(sized.limit(0), (1,), Fraction(1)).count() == 0
    texts = [None, "", " \t\n", "a\x0bb\x1cc d ", " x y", "word " * 5000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count("text").alias("n"))
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
