"""Vectors in tasks: arrays from Arrow lists, and searches of sharded vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` doubles per list; shorter lists end in zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def search_shards(
    members: DataFrame,
    queries: DataFrame,
    shards: int,
    width: int,
    index: Callable[[np.ndarray, np.ndarray, np.ndarray], Any],
    search: Callable[[Any, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    finish: Callable[[Any], pa.RecordBatch] | None,
    schema: str,
) -> DataFrame:
    """Searches each shard of ``members`` with the ``queries`` sent to it.  Both
    have the columns shard (0 to ``shards`` - 1), id (long), weight (long) and
    vector.  A task holds the members of one shard, as ``index`` of their ids,
    weights and vectors, while the queries stream past ``search`` in batches."""
    columns = ("shard", "kind", "id", "weight", "vector")
    rows = members.withColumn("kind", F.lit(0)).select(*columns).unionByName(queries.withColumn("kind", F.lit(1)).select(*columns))
    rows = rows.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "kind", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, built = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                if lo == hi:
                    continue
                if keys[lo] // 2 != shard:
                    if built is not None and finish:
                        yield finish(built)
                    shard, held, built = keys[lo] // 2, [], None
                part = batch.slice(lo, hi - lo)
                ids, vectors = part.column(2).to_numpy(), matrix(part.column(4), width)
                if keys[lo] % 2 == 0:
                    held.append((ids, part.column(3).to_numpy(), vectors))
                elif held or built is not None:
                    if built is None:
                        built, held = index(*(np.concatenate(x) for x in zip(*held))), []
                    yield search(built, ids, part.column(3).to_numpy(), vectors)
        if built is not None and finish:
            yield finish(built)

    return rows.mapInArrow(run, schema)
