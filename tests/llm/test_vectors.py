"""Vector search and links against brute force."""

from __future__ import annotations

import numpy as np

from bursa.llm import exact_search, near_vectors, vectors
from bursa.llm.components import connected_components
from bursa.llm.small_world import SmallWorldGraph

VECTORS = "vec_id long, embedding array<double>, label int"


def _vectors():
    """Random vectors with close copies, equal ones and one large group."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 16))
    near = base[:80] + 0.1 * rng.normal(size=(80, 16))
    group = base[0] + 0.05 * rng.normal(size=(120, 16))
    return np.vstack([base, near, group, base[100:110]])


def _odd(rows):
    bad = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return rows + [(10_000 + i, v, None) for i, v in enumerate(bad)]


def test_links_and_components_equal_brute_force(spark):
    rows = _vectors()
    ids = np.arange(len(rows)) * 3 + 1
    got = near_vectors.link_vectors(spark.createDataFrame(_odd([(int(i), r.tolist(), 0) for i, r in zip(ids, rows)]), VECTORS)).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = ids.copy()
    while (new := np.minimum(label, np.where(linked, label, label.max()).min(1))).tolist() != label.tolist():
        label = new
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(1), label)}
    want |= {10_000 + i: (0, 10_000 + i, True) for i in range(6)}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(got) == len(want)


def test_graph_finds_nearest_vectors():
    rows = np.random.default_rng(6).normal(size=(3000, 16))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    found, _ = SmallWorldGraph(rows[:2800]).search(rows[2800:], 64)
    assert (found[:, 0] == (rows[2800:] @ rows[:2800].T).argmax(1)).mean() >= 0.95


def test_components_of_a_path_a_star_and_a_pair(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(501, 700)]
    links = spark.createDataFrame(path + star + [(901, 900), (901, 900), (5, 5), (None, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 500 for i in range(500, 700)} | {900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_exact_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "PARTITION_ROWS", 60)  # many annuli
    rows = np.floor(_vectors() * 4)
    vectors = spark.createDataFrame(_odd([(i, r.tolist(), 0) for i, r in enumerate(rows)]), VECTORS).where("vec_id <> 10001 and vec_id <> 10002")
    got = exact_search.search_exactly(vectors, vectors.where("vec_id % 10 = 0 and vec_id < 10000"), 5).collect()
    want = set()
    for q in range(0, len(rows), 10):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), float(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_searching_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0], 0)], VECTORS)
    assert sorted(map(tuple, exact_search.search_exactly(two, two, 5).collect())) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert exact_search.search_exactly(two.limit(0), two.limit(0), 5).count() == 0
    assert near_vectors.link_vectors(two.limit(0)).count() == 0


def test_two_shards_are_searched_one_way_only(spark, monkeypatch):
    sent = []

    def search_shards(members, queries, *rest):
        sent.append((queries.count(), rest[0]))
        return vectors.search_shards(members, queries, *rest)

    monkeypatch.setattr(near_vectors, "search_shards", search_shards)
    rows = np.vstack([np.eye(16)] * 3 + [np.eye(16) + 0.01])  # 16 pairs of different vectors, one of each three times
    got = near_vectors.link_vectors(spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)], VECTORS)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i, 3, i % 16) for i in range(64)}
    (queries, shards), = sent
    assert queries == 32 * (shards // 2 + 1)
