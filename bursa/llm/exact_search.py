"""Exact search for the largest inner products by a pivot-distance index.

One more component gives all vectors the same length, so the largest inner
products belong to the nearest vectors.  Each vector is keyed by its nearest
pivot and its distance from it, and the table is range-sorted by that key: a
partition holds neighbouring annuli.  A query first searches the annulus that
it lies in itself.  The distance of its k-th best vector then bounds the rest:
by the triangle inequality an annulus whose distances differ from the query's
by more than that can't hold a better one and isn't searched.

Vectors that are null or hold null or non-finite components take no part, nor
do rows without an id.  Shorter vectors count as zeros beyond their end.  Ties
go to the smaller id.  Rows that share an id never find one another.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursa.llm.tables import written
from bursa.llm.vectors import is_finite, matrix, search_shards

PIVOTS = 32
#: Rows of a partition, and the most partitions there are: the table of annuli has PARTITIONS + PIVOTS rows at most.
PARTITION_ROWS, PARTITIONS = 8192, 4096
QUERY_ROWS = 256
#: Distances are rounded by far less than this; bounds are loosened by it.
SLACK = 1e-6


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best members for each query; ``ids`` are in rising order."""
    found = []
    for lo in range(0, len(queries), QUERY_ROWS):
        own = query_ids[lo : lo + QUERY_ROWS]
        scores = queries[lo : lo + QUERY_ROWS] @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(own), -np.inf)
        row, member = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        order = np.lexsort((member, -scores[row, member], row))
        row, member = row[order], member[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, member = row[rank < k], member[rank < k]
        found.append((own[row], ids[member], scores[row, member]))
    query, member, score = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_pydict({"query_id": query.astype(np.int64), "found": member.astype(np.int64), "score": score.astype(np.float64)})


def search_exactly(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with another id
    and the largest inner products: query_id, rank from 1, the id, score."""

    def usable(table: DataFrame) -> DataFrame:
        held = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return held.where(F.col("id").isNotNull() & is_finite("vector"))

    members, asked = written(usable(vectors), "searched_vectors"), written(usable(queries), "query_vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest, width = members.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, asked.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])
    sample = members.orderBy(F.xxhash64("vector"), "id").limit(PIVOTS).collect()

    def lengthened(rows: np.ndarray) -> np.ndarray:
        return np.hstack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))[:, None]])

    pivots = np.zeros((max(1, len(sample)), width + 1))
    for row, point in zip(pivots, sample):
        row[: len(point["vector"])] = point["vector"]
        row[width] = np.sqrt(max(0.0, longest - (row[:width] ** 2).sum()))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(lengthened(matrix(batch.column(1), width)), pivots)
            pivot = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(pivot, pa.int64()), pa.array(away[np.arange(len(away)), pivot])],
                names=["id", "vector", "pivot", "away"],
            )

    partitions = min(PARTITIONS, max(1, -(-count // PARTITION_ROWS)))
    keys = members.mapInArrow(keyed, "id long, vector array<double>, pivot long, away double")
    index = keys.repartitionByRange(partitions, "pivot", "away", "id").withColumn("shard", F.spark_partition_id().cast("long"))
    index = written(index.withColumn("weight", F.lit(0).cast("long")), "annuli")
    annuli = index.groupBy("shard", "pivot").agg(F.min("away").alias("near"), F.max("away").alias("far")).orderBy("pivot", "near").collect()
    bounds = np.array([tuple(a) for a in annuli], dtype=float).reshape(-1, 4)
    partitions = int(bounds[:, 0].max(initial=0)) + 1  # Spark may have made more or fewer

    def routed(batches: Iterator[pa.RecordBatch], later: bool) -> Iterator[pa.RecordBatch]:
        """Each query once for every partition that it must search."""
        shards, pivot, near, far = bounds[:, 0].astype(int), bounds[:, 1].astype(int), bounds[:, 2], bounds[:, 3]
        for batch in batches:
            for lo in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(lo, QUERY_ROWS)
                rows = matrix(part.column(1), width)
                away = _distances(np.hstack([rows, np.zeros((len(rows), 1))]), pivots)[:, pivot]
                gap = np.maximum(np.maximum(near - away, away - far), 0)
                # The nearest annulus, the one around the nearest pivot first among equals.
                first = np.lexsort((away, gap), axis=1)[:, 0]
                home = shards[first]
                wanted = np.zeros((len(rows), partitions), bool)
                if later:
                    least = part.column(2).to_numpy(zero_copy_only=False)
                    reach = np.sqrt(np.maximum((rows**2).sum(1) + longest - 2 * least, 0))
                    row, at = np.nonzero(gap <= (np.where(np.isnan(least), np.inf, reach) * (1 + SLACK) + SLACK)[:, None])
                    wanted[row, shards[at]] = True
                    wanted[np.arange(len(rows)), home] = False
                else:
                    wanted[np.arange(len(rows)), home] = True
                row, shard = np.nonzero(wanted)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard, pa.int64()), taken.column(0), pa.array(np.zeros(len(row), np.int64)), taken.column(1)],
                    names=["shard", "id", "weight", "vector"],
                )

    route = "shard long, id long, weight long, vector array<double>"

    def searched(routes: DataFrame) -> DataFrame:
        return search_shards(
            index,
            routes,
            partitions,
            width,
            lambda ids, _, rows: (ids, rows),
            lambda held, ids, _, rows: _best(*held, ids, rows, k),
            None,
            "query_id long, found long, score double",
        )

    if not count or not len(bounds):
        first = later = members.selectExpr("id as query_id", "id as found", "0d as score").limit(0)
    else:
        first = written(searched(asked.mapInArrow(lambda b: routed(b, False), route)), "first_found")
        least = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("there")).where(F.col("there") >= k)
        bounded = asked.join(least, asked.id == least.query_id, "left").select("id", "vector", "least")
        later = searched(bounded.mapInArrow(lambda b: routed(b, True), route))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = first.unionByName(later).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(id_col), "score")
