"""Hard negatives for contrastive training: vectors of another label that score
almost as high against an anchor as its positives.

Scores are inner products of whole-number vectors.  A vector is stored as a few
one-bit codes.  Each code holds the signs of what the codes before it have left
over, after another random rotation, with its alignment: the factor that brings
the code closest to the vector.  Counting bits estimates a score from the codes.
What they leave over has a known length, so by the Cauchy-Schwarz inequality the
true score lies in an interval around the estimate.  Vectors whose interval can't
reach the scores that are asked for drop out, code by code, and only those left
are scored, in whole numbers.  The result is exact.

Vectors are dealt by id to shards that fit a task, whatever their labels, and the
anchors stream past every shard in batches.  A shard returns its few best for
each anchor.

Vectors that are null or hold null or non-finite components take no part, nor do
rows without a label or an id.  Shorter vectors count as zeros beyond their end.
Rows that share an id count as one, that with the smallest label and vector.  Ties
go to the smaller id.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursa.llm.clustering import whole_vector
from bursa.llm.tables import written
from bursa.llm.vectors import is_finite, matrix

#: Codes of a vector; each leaves about 0.6 of the length that it finds.
CODES = 6
#: Once so few vectors are left they are scored without looking at further codes.
FEW = 256
#: Components that a shard holds at most, and the fewest rows worth a shard.
SHARD_VALUES, LEAST_ROWS = 1 << 22, 2048
#: Bits that a component of a rotated anchor is rounded to.
ANCHOR_BITS = 8
SLACK = 1e-9

ALL = (np.iinfo(np.int64).min // 4, np.iinfo(np.int64).max // 4)


def rotations(width: int) -> list[np.ndarray]:
    """Random rotations, the same ones in every task."""
    draw = np.random.default_rng(7)
    return [np.linalg.qr(draw.normal(size=(width, width)))[0] for _ in range(CODES)]


class CodedVectors:
    """Vectors of a shard with their one-bit codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        width = vectors.shape[1]
        self.rotations = rotations(width)
        left = self.vectors.astype(np.float64)
        self.longest = np.sqrt((left**2).sum(1)).max(initial=0)
        self.codes, self.alignments, self.left_over = [], [], []
        for rotation in self.rotations:
            left = left @ rotation
            positive = left > 0
            alignment = np.abs(left).mean(1)
            left -= np.where(positive, alignment[:, None], -alignment[:, None])
            bits = np.zeros((len(left), -(-width // 64) * 64), bool)
            bits[:, :width] = positive
            self.codes.append(np.packbits(bits, axis=1).view(np.uint64))
            self.alignments.append(alignment)
            self.left_over.append(np.sqrt((left**2).sum(1)))

    def _signed_sums(self, code: int, rows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, float]:
        """Sums of a rotated anchor's components with the signs of the rows'
        codes, by counting bits, and the length that rounding took from it."""
        low = anchor.min()
        step = max((anchor.max() - low) / (2**ANCHOR_BITS - 1), 1e-300)
        levels = np.rint((anchor - low) / step).astype(np.int64)
        bits = np.zeros((ANCHOR_BITS, self.codes[code].shape[1] * 64), bool)
        bits[:, : len(anchor)] = levels >> np.arange(ANCHOR_BITS)[:, None] & 1
        held, set_levels = self.codes[code][rows], np.zeros(len(rows))
        for power, plane in enumerate(np.packbits(bits, axis=1).view(np.uint64)):
            set_levels += np.bitwise_count(held & plane).sum(1, dtype=np.int64) << power
        positive = low * np.bitwise_count(held).sum(1, dtype=np.int64) + step * set_levels
        rounded = low + step * levels
        return 2 * positive - rounded.sum(), float(np.sqrt(((anchor - rounded) ** 2).sum()))

    def best(self, anchor: np.ndarray, rows: np.ndarray, ranges: list[tuple[int, int]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ``count`` best of ``rows`` in it:
        their positions and scores."""
        turned, length = anchor.astype(np.float64), float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        estimate = np.zeros(len(rows))
        rounding = np.full(len(rows), SLACK * length * self.longest + SLACK)
        for code, rotation in enumerate(self.rotations):
            if len(rows) <= FEW:
                break
            turned = turned @ rotation
            sums, lost = self._signed_sums(code, rows, turned)
            alignment = self.alignments[code][rows]
            estimate += alignment * sums
            rounding += alignment * (lost * np.sqrt(len(anchor)))
            reach = self.left_over[code][rows] * length + rounding
            least, most = estimate - reach, estimate + reach
            kept = np.zeros(len(rows), bool)
            for low, high in ranges:
                sure = least[(least >= low) & (most <= high)]
                floor = np.partition(sure, -count)[-count] if len(sure) >= count else low
                kept |= (most >= max(low, floor)) & (least <= high)
            rows, estimate, rounding = rows[kept], estimate[kept], rounding[kept]
        scores = self.vectors[rows] @ anchor
        for low, high in ranges:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((rows[inside], -scores[inside]))[:count]]
            yield rows[first], scores[first]


def _searched(members: DataFrame, anchors: DataFrame, shards: int, width: int, count: int, same_label: bool, percent: int) -> DataFrame:
    """The best members of every shard for each anchor: those of its label, or
    for each of its ``positive_scores`` those of other labels that score between
    ``percent`` of it and itself."""
    columns = ("shard", "asks", "id", "label", "vector", "positive_scores")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    stored = members.select(shard.alias("shard"), F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("positive_scores"))
    asked = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    rows = stored.unionByName(asked.select(*columns)).repartitionById(shards, F.col("shard")).sortWithinPartitions("asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, coded, everyone = [], None, None
        for batch in batches:
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            stored_rows = int(np.searchsorted(asks, True))
            if stored_rows:
                part = batch.slice(0, stored_rows)
                held.append((part.column(2).to_numpy(), part.column(3).to_numpy(), matrix(part.column(4), width).astype(np.int64, copy=False)))
            part = batch.slice(stored_rows)
            if not part.num_rows or not (held or coded):
                continue
            if coded is None:
                coded, held = CodedVectors(*(np.concatenate(x) for x in zip(*held))), []
                everyone = np.arange(len(coded.ids))
            found: list[tuple[np.ndarray, ...]] = []
            anchors_here = zip(part.column(2).to_numpy(), part.column(3).to_numpy(), matrix(part.column(4), width).astype(np.int64, copy=False), part.column(5).to_pylist())
            for ident, label, vector, positive_scores in anchors_here:
                if same_label:
                    wanted, ranges, keys = (coded.labels == label) & (coded.ids != ident), [ALL], [0]
                else:
                    wanted, keys = coded.labels != label, sorted(set(positive_scores))
                    ranges = [(-(-percent * score // 100), score) for score in keys]
                for key, (at, scores) in zip(keys, coded.best(vector, everyone[wanted], ranges, count)):
                    found.append((np.full(len(at), ident), np.full(len(at), key), coded.ids[at], scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], names=["anchor_id", "positive_score", "found", "score"])

    return rows.mapInArrow(search, "anchor_id long, positive_score long, found long, score long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each row of ``vectors`` where ``is_anchor`` holds, and each of the
    ``positives`` highest-scoring rows of its label, the ``negatives``
    highest-scoring rows of other labels with a score from ``percent`` % of the
    positive's up to it: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.  Components count in whole steps of
    1 / ``steps``."""
    held = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    held = held.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
    held = held.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    held = written(held, "labelled_vectors")
    count, width = held.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width)
    rows = max(1, SHARD_VALUES // width)
    shards = max(1, -(-count // rows), min(vectors.sparkSession.sparkContext.defaultParallelism, count // LEAST_ROWS))
    members = held.select("id", "label", whole_vector("vector", width, steps).alias("vector"))
    anchors = held.where("is_anchor").select("id", "label", whole_vector("vector", width, steps).alias("vector"))

    best_first = [F.desc("score"), F.col("found")]
    nearest = _searched(members, anchors.withColumn("positive_scores", F.lit(None).cast("array<long>")), shards, width, positives, True, percent)
    by_anchor = Window.partitionBy("anchor_id").orderBy(*best_first)
    nearest = nearest.withColumn("place", F.row_number().over(by_anchor)).where(F.col("place") <= positives)
    nearest = written(nearest.select("anchor_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = nearest.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores"))
    asked = anchors.join(scores, anchors.id == scores.anchor_id).select("id", "label", "vector", "positive_scores")
    near = _searched(members, asked, shards, width, negatives, False, percent)
    by_positive = Window.partitionBy("anchor_id", "positive_score").orderBy(*best_first)
    near = near.withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives)
    return nearest.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
