"""Clustering and hard negatives against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from bursa.llm import clustering, hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, cluster string"


def _table(spark, rows, labels):
    odd = [(None, 1), ([], 1), ([float("nan")] * 8, 1), ([None] + [0.0] * 7, 1), ([float("inf")] * 8, 1), ([1.0] * 8, None)]
    values = [(i, row.tolist(), int(label), "x") for i, (row, label) in enumerate(zip(rows, labels))]
    return spark.createDataFrame(values + [(90_001 + i, vector, label, None) for i, (vector, label) in enumerate(odd)], VECTORS)


def _rows():
    """Scattered vectors, one family of near copies and many equal rows."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(500, 8))
    rows[100:180] = rows[0] + 0.05 * rng.normal(size=(80, 8))
    rows[200:260] = rows[1]
    rows[260:270] = 0
    return rows, rng.integers(0, 3, len(rows))


def test_clusters_equal_brute_force(spark):
    rows, labels = _rows()
    got = clustering.cluster_vectors(_table(spark, rows, labels), 8, "s", clusters=12, rounds=4).collect()
    ids = np.array([*range(len(rows)), 90_006])
    points = np.floor(256 * np.vstack([rows, np.ones(8)])).astype(int)
    centroids = points[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"s{ids[i]}".encode()).hexdigest())[:12]].copy()
    for turn in range(5):
        away = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = away.argmin(1)
        if turn < 4:
            for c in set(nearest.tolist()):
                centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    least = away.min(1)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    want = {(int(i), int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), digests[c]) for i, c, d in zip(ids, nearest, least)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_bounds_never_change_an_assignment():
    rng = np.random.default_rng(4)
    points = rng.integers(-40, 40, (3000, 5))
    cluster, second = np.zeros(3000, np.int32), np.ones(3000, np.int32)
    upper, lower = np.full(3000, np.inf), np.zeros(3000)
    rows = earlier = points[:25].copy()
    for _ in range(8):
        clustering.Centroids(rows, earlier).assign(points, cluster, second, upper, lower)
        assert (cluster == ((points[:, None] - rows) ** 2).sum(2).argmin(1)).all()
        earlier, rows = rows, rows + rng.integers(-3, 4, rows.shape)


def test_few_or_no_vectors_to_cluster(spark):
    table = _table(spark, np.ones((2, 8)), [0, 0]).where("vec_id < 2")
    same = table.unionByName(table)
    assert sorted(r[:5] for r in map(tuple, clustering.cluster_vectors(same, 8, "s").collect())) == [(i, 0, 0, 0, 0) for i in (0, 0, 1, 1)]
    assert clustering.cluster_vectors(table.limit(0), 8, "s").count() == 0


def _negatives_by_force(ids, points, labels, positives, negatives):
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        near = order[labels[order] != labels[a]]
        for p in [x for x in order if labels[x] == labels[a] and x != a][:positives]:
            good = near[(80 * scores[p] <= 100 * scores[near]) & (scores[near] <= scores[p])][:negatives]
            found |= {(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n])) for rank, n in enumerate(good, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 8 * 150)
    monkeypatch.setattr(hard_negatives, "FEW", 4)  # so that the codes have to decide
    rows, labels = _rows()
    table = _table(spark, rows, labels)
    got = hard_negatives.mine_hard_negatives(table.unionByName(table), F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    points = np.vstack([np.floor(256 * rows).astype(int), np.zeros(8, int)])  # an empty vector scores 0
    want = _negatives_by_force(np.array([*range(len(rows)), 90_002]), points, np.array([*labels, 1]), 3, 4)
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_hard_negatives_of_few_or_no_rows(spark):
    table = _table(spark, np.ones((1, 8)), [0])
    assert hard_negatives.mine_hard_negatives(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_intervals_hold_the_scores():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (4000, 70))
    coded = hard_negatives.CodedVectors(np.arange(4000), np.zeros(4000), vectors)
    for anchor in vectors[:20]:
        ((at, scores),) = coded.best(anchor, np.arange(4000), [(-(10**6), 10**6)], 7)
        inside = (vectors @ anchor)[np.abs(vectors @ anchor) <= 10**6]
        assert scores.tolist() == sorted(inside.tolist(), reverse=True)[:7] and (vectors[at] @ anchor == scores).all()
