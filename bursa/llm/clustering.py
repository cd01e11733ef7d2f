"""Exact clustering of whole-number vectors around centroids.

Every vector remembers its centroid, the one that came second, and bounds on its
distances from them.  In each round the bounds move with the centroids.  Where
they still prove the centroid nearest, nothing is compared.  Other vectors start
from the closer one of the two and look at its neighbours in the order of their
distance, as far as the triangle inequality leaves a chance to be among the two
nearest; each better one found makes that ball smaller.  Whatever lies inside is
compared in whole numbers, so results don't depend on rounding or partitions.

The vectors with their bounds are written after each round.  A task holds one
batch of them and the centroids; sums per centroid are combined before they
are shuffled.

Vectors that are null, of another width, or hold null or non-finite components
take no part.  Repeated rows count each on its own.  Fewer vectors than clusters
make fewer clusters, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.llm.tables import row_hash, written
from bursa.llm.vectors import is_finite, matrix

CLUSTERS, ROUNDS = 40, 5
#: Bounds are loosened by this share, far more than rounding can amount to.
SLACK = 1e-9
STATE = ("cluster", "second", "upper", "lower")


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row from its counterpart."""
    between = rows - others
    return np.einsum("ij,ij->i", between, between)


class Centroids:
    """Centroids with their neighbours in the order of distance, and how far
    each has moved since the vectors' bounds were set."""

    def __init__(self, rows: np.ndarray, earlier: np.ndarray):
        self.rows = rows
        apart = np.sqrt(((rows[:, None, :] - rows[None, :, :]).astype(float) ** 2).sum(2))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1) * (1 - SLACK)
        moved = np.sqrt(((rows - earlier).astype(float) ** 2).sum(1)) * (1 + SLACK)
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, i).max(initial=0) for i in range(len(rows))])
        np.fill_diagonal(apart, np.inf)
        self.half_gap = apart.min(1) / 2 * (1 - SLACK)

    def assign(self, points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Brings the state of ``points`` up to date, in place."""
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        safe = np.maximum(lower, self.half_gap[cluster])
        open_ = np.flatnonzero(upper >= safe)
        own = squared_distances(points[open_], self.rows[cluster[open_]])
        upper[open_] = np.sqrt(own) * (1 + SLACK)
        still = upper[open_] >= safe[open_]
        open_, own = open_[still], own[still]
        if len(self.rows) == 1 or not len(open_):
            return
        near, far = cluster[open_], second[open_]
        near_by, far_by = own, squared_distances(points[open_], self.rows[far])
        swap = (far_by < near_by) | ((far_by == near_by) & (far < near))
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        near_by, far_by = np.where(swap, far_by, near_by), np.where(swap, near_by, far_by)
        start, known, away = near.copy(), far.copy(), np.sqrt(near_by) * (1 + SLACK)
        ball = away + np.sqrt(far_by) * (1 + SLACK)
        left = np.arange(len(open_))
        for step in range(1, len(self.rows)):
            left = left[self.apart[start[left], step] <= ball[left]]
            if not len(left):
                break
            found = self.neighbours[start[left], step]
            new = found != known[left]
            at, found = left[new], found[new]
            by = squared_distances(points[open_[at]], self.rows[found])
            first = (by < near_by[at]) | ((by == near_by[at]) & (found < near[at]))
            next_ = ~first & ((by < far_by[at]) | ((by == far_by[at]) & (found < far[at])))
            better = at[first]
            far[better], far_by[better] = near[better], near_by[better]
            near[better], near_by[better] = found[first], by[first]
            far[at[next_]], far_by[at[next_]] = found[next_], by[next_]
            ball[at] = away[at] + np.sqrt(far_by[at]) * (1 + SLACK)
        cluster[open_], second[open_] = near, far
        upper[open_], lower[open_] = np.sqrt(near_by) * (1 + SLACK), np.sqrt(far_by) * (1 - SLACK)


def whole_vector(vector: str, width: int, steps: int) -> F.Column:
    """Components in whole steps of 1 / ``steps``.  They are held to a range in
    which no squared distance leaves 64 bits."""
    limit = float(int((2**62 / max(1, width)) ** 0.5) // 2)
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * steps, F.lit(limit)), F.lit(-limit))).cast("long"))


def cluster_vectors(
    vectors: DataFrame, width: int, seed: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, steps: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Clusters the ``vectors`` with ``width`` components: the id, ``cluster``,
    ``distance`` (squared, from its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``.

    The first centroids are the vectors with the smallest SHA-256 of ``seed``
    and their id.  Each of the ``rounds`` moves every centroid to the rounded-down
    mean of its vectors."""
    held = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    held = held.where(is_finite("vector") & (F.size("vector") == width)).select("id", whole_vector("vector", width, steps).alias("vector"))
    held = written(held, "whole_vectors")
    drawn = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    firsts = held.where("id is not null").orderBy(drawn, row_hash(held)).limit(clusters).collect()
    if not firsts:  # nothing to cluster, or nothing with an id
        zero = F.lit(0).cast("long")
        return held.limit(0).select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), zero.alias("distance"), zero.alias("cluster_inertia"), zero.alias("inertia"), F.lit("").alias("centroid_sha256"))
    rows = np.array([first["vector"] for first in firsts], np.int64).reshape(len(firsts), width)
    unknown = (F.lit(0), F.lit(min(1, len(rows) - 1)), F.lit(float("inf")), F.lit(0.0))
    state = held.select("id", "vector", *[value.alias(name) for name, value in zip(STATE, unknown)])
    earlier = rows
    for turn in range(rounds + 1):
        state = written(_assigned(state, Centroids(rows, earlier), width, last=turn == rounds), "assigned_vectors")
        if turn < rounds:
            earlier, rows = rows, _means(state, rows)
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row["cluster_inertia"] for row in inertia)
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in rows]
    known = [(row["cluster"], row["cluster_inertia"], total, digests[row["cluster"]]) for row in inertia]
    about = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = state.join(F.broadcast(about), "cluster")  # a row for each cluster
    return found.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _means(state: DataFrame, rows: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; a centroid without any stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(rows.shape[1])]
    moved = rows.copy()
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def _assigned(state: DataFrame, centroids: Centroids, width: int, last: bool) -> DataFrame:
    """One round of assignments: the state after it, or at ``last`` each
    vector's cluster and distance."""
    fields = [state.schema["id"], T.StructField("cluster", T.IntegerType())]
    if last:
        schema = T.StructType([*fields, T.StructField("distance", T.LongType())])
    else:
        schema = T.StructType([*state.schema.fields[:2], *(T.StructField(f.name, f.dataType) for f in state.schema.fields[2:])])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), width).astype(np.int64, copy=False)
            cluster, second, upper, lower = (batch.column(i).to_numpy().copy() for i in range(2, 6))
            centroids.assign(points, cluster, second, upper, lower)
            if last:
                columns = [batch.column(0), pa.array(cluster), pa.array(squared_distances(points, centroids.rows[cluster]))]
            else:
                columns = [batch.column(0), batch.column(1), *map(pa.array, (cluster, second, upper, lower))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return state.mapInArrow(assign, schema)
