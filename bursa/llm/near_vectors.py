"""Near-duplicate embeddings by small-world graphs.

Vectors are dealt to shards and each shard builds a hierarchical navigable
small-world graph.  Every vector then searches its own shard and half of the
others: of two shards only one is searched with the vectors of the other, and a
link found there counts for both of its ends.  An audit compares
the links that the first queries of a shard find with those of a full scan; as
long as too many are missing, the beam doubles.  A query whose whole beam is
linked is repeated with a wider one, so groups of any size are found whole.
Cosines are verified in double precision.

Equal vectors are searched once.  A task reports the number of a vector's links
and one of them, and joins the members that share a query itself, so a group
of n copies costs n rows and not n * n.

Vectors that are null, zero, or hold null or non-finite components have no
links and form components of their own.  Rows without an id are returned with
no links and no component.  Rows that share an id count one by one as links of
others, and each gets what the id has.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursa.llm.components import connected_components
from bursa.llm.small_world import SmallWorldGraph
from bursa.llm.tables import written
from bursa.llm.vectors import is_finite, search_shards

SHARDS = 11
SHARD_ROWS = 250_000
#: Queries of a shard that a full scan repeats, and the share of their links that must be found.
AUDITED, RECALL = 256, 0.99
BEAM = 24
BATCH = 512


class _Shard:
    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float):
        self.ids, self.copies, self.vectors, self.least = ids, copies, vectors, least
        self.graph, self.beam, self.audited = SmallWorldGraph(vectors), BEAM, 0
        self.joined = np.arange(len(ids))  # members that are known to be connected point to a smaller one
        self.found = np.zeros(len(ids), np.int64)  # links of members to vectors of other shards

    def _root(self, member: int) -> int:
        while self.joined[member] != member:
            self.joined[member] = self.joined[self.joined[member]]
            member = self.joined[member]
        return member

    def links(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) pairs whose cosine is at least ``least``."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.arange(len(queries))
        while len(left):
            wide = []
            size = max(1, BATCH * BEAM // beam)
            for lo in range(0, len(left), size):
                part = left[lo : lo + size]
                if beam >= len(self.ids):
                    row, member = np.nonzero(queries[part] @ self.vectors.T >= self.least)
                else:
                    near, rough = self.graph.search(queries[part], beam)
                    full = rough[:, -1] >= self.least - 1e-5
                    wide.append(part[full])
                    row, column = np.nonzero((rough >= self.least - 1e-5) & (near >= 0) & ~full[:, None])
                    member = near[row, column]
                    exact = np.einsum("ij,ij->i", queries[part[row]], self.vectors[member]) >= self.least
                    row, member = row[exact], member[exact]
                found.append((part[row], member))
            left, beam = np.concatenate(wide) if wide else left[:0], 4 * beam
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def audit(self, queries: np.ndarray) -> None:
        true = int(sum((queries[lo : lo + BATCH] @ self.vectors.T >= self.least).sum() for lo in range(0, len(queries), BATCH)))
        while self.beam < len(self.ids) and len(self.links(queries, self.beam)[0]) < RECALL * true:
            self.beam *= 2
        self.audited += len(queries)

    def search(self, ids: np.ndarray, copies: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """Links of queries, a slice at a time: a large family has many.  Linked
        members count the ``copies`` of a query, 0 for the shard's own ones.  No
        query is answered before it or ``AUDITED`` others have been audited."""
        if self.audited < AUDITED:
            self.audit(queries[: AUDITED - self.audited])
        parts = [self._linked(ids[lo : lo + BATCH], copies[lo : lo + BATCH], queries[lo : lo + BATCH]) for lo in range(0, len(ids), BATCH)]
        return self.rows(*(np.concatenate(column) for column in zip(*parts)))

    def _linked(self, ids: np.ndarray, copies: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, member = self.links(queries, self.beam)
        other = self.ids[member] != ids[query]
        query, member = query[other], member[other]
        np.add.at(self.found, member, copies[query])
        order = np.lexsort((self.ids[member], query))
        query, member = query[order], member[order]
        linked, first, counts = np.unique(query, return_index=True, return_counts=True)
        lead = np.repeat(member[first], counts)
        for a, b in set(zip(lead.tolist(), member.tolist())):
            if (x := self._root(a)) != (y := self._root(b)):
                x, y = (x, y) if self.ids[x] < self.ids[y] else (y, x)
                self.joined[y] = x
        links = np.add.reduceat(self.copies[member], first) if len(first) else first
        return ids[linked], self.ids[member[first]], links

    def finish(self) -> pa.RecordBatch:
        members = np.flatnonzero((self.joined != np.arange(len(self.ids))) | (self.found > 0))
        roots = np.array([self._root(x) for x in members.tolist()], dtype=np.int64)
        return self.rows(self.ids[members], self.ids[roots], self.found[members])

    @staticmethod
    def rows(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links`` (other vectors with a cosine
    of at least ``least``), ``component_id`` (the smallest id reached by links)
    and ``kept``, true for one row's id of each component."""
    held = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = held.where(F.col("id").isNotNull() & is_finite("vector")).withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
    # As an array the norm is worked out once per vector and not once per component.
    norms = F.array_repeat("norm", F.size("vector"))
    unit = usable.select("id", F.zip_with("vector", norms, lambda x, n: x / n).alias("vector"))
    unit = written(unit.withColumn("key", F.xxhash64("vector")), "unit_vectors")
    texts = unit.groupBy("key", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = written(texts, "distinct_vectors")
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(SHARDS, -(-count // SHARD_ROWS)) | 1  # odd, so that each shard has as many others to search as search it
    members = distinct.select(F.pmod("key", F.lit(shards)).alias("shard"), F.col("first").alias("id"), F.col("copies").alias("weight"), "vector")
    steps = members.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(shards // 2))))
    queries = steps.select(((F.col("shard") + F.col("step")) % shards).alias("shard"), "id", F.when(F.col("step") > 0, F.col("weight")).otherwise(0).alias("weight"), "vector")
    found = search_shards(
        members,
        queries,
        shards,
        width,
        lambda ids, copies, rows: _Shard(ids, copies, rows, least),
        lambda shard, ids, copies, rows: shard.search(ids, copies, rows),
        lambda shard: shard.finish(),
        "a long, b long, links long",
    )
    found = written(found, "vector_links")
    copies = written(
        unit.join(distinct.withColumnRenamed("vector", "same"), (unit.key == distinct.key) & F.col("vector").eqNullSafe(F.col("same"))).select(
            "id", "first", "copies"
        ),
        "vector_copies",
    )
    same = copies.where("copies > 1").select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(found.select("a", "b").unionByName(same))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).select(F.col("a").alias("first"), "links")
    counted = copies.join(links, "first", "left").groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    ids = vectors.select(F.col(id_col).cast("long").alias("id"))
    return ids.join(counted, "id", "left").join(components, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
