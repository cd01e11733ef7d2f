"""Mixing of sources to target weights over the course of training.

Every source has a weight at the start and at the end of training and moves
from one to the other in a straight line.  The integral of that line is the
source's share of all tokens, held to at most ``max_repeats`` times what the
source has; what it can't take goes to the others by weight.  A document's
place among its source's tokens is turned into a training position by
inverting the source's cumulative demand, so a source that fades comes early
and one that grows comes late.

Documents follow one another in the order of a keyed hash.  Running totals are
taken over buckets first and inside a bucket after that, so a source that holds
most of the corpus is spread over many tasks.  The last use of a source is cut
where its target is met, so every source gives its target to the word.

Documents without a source form a source of their own, the last one.  Documents
of size 0 or null are never taken.  Rows that are equal in every column count
each on its own.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursa.llm.tables import row_hash, written

BUCKET_ROWS = 5_000
HASH_RANGE = 1 << 40
#: Columns that the mix adds.
MIXED = ("source_size", "target", "taken", "positions", "lengths")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), count), "")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size).  The targets add up
    to all sizes; none exceeds ``max_repeats`` times its source.  ``weights``
    has source, start_weight and end_weight.  Both have one row per source.

    Sources are taken in the order in which rising shares reach their limits.
    The share per unit of weight is settled when the next limit is out of
    reach."""
    joined = sizes.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed")), "left")
    joined = joined.drop("weighed").fillna(0.0, ["start_weight", "end_weight"])
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    joined = joined.withColumn("weight", F.when(F.col("source_size") > 0, weight).otherwise(0.0))
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    by_limit = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    met = F.coalesce(F.sum(F.when(F.col("weight") > 0, limit)).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(F.col("weight") > 0, (F.sum("source_size").over(everything) - met) / still)
    leveled = joined.withColumn("level", level)
    target = F.least(limit, F.max("level").over(everything) * F.col("weight"))
    return leveled.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("level", "weight")


def mix_sources(
    docs: DataFrame, weights: DataFrame, size_col: str, source_col: str = "source", max_repeats: int = 3, seed: int = 7
) -> DataFrame:
    """Every row of ``docs`` with ``source_size`` and ``target`` of its source,
    ``positions`` (where in training, 0 to 1, each use stands), ``lengths`` (how
    much of the document each use takes, from its start) and ``taken``, their
    sum.  Columns of ``docs`` with these names are replaced."""
    docs = docs.drop(*MIXED)
    held = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_col).alias("source"),
        F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), row_hash(docs)), F.lit(HASH_RANGE)).alias("order"),
    )
    held = written(held, "mixed_documents")
    buckets = max(1, -(-held.count() // BUCKET_ROWS))
    held = held.withColumn("bucket", F.floor(F.col("order") * F.lit(buckets) / F.lit(HASH_RANGE)).cast("int"))
    parts = written(held.groupBy("source", "bucket").agg(F.sum("size").alias("part")), "mixed_parts")
    sizes = parts.groupBy("source").agg(F.sum("part").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("part").over(before), F.lit(0))).join(
        targets, F.col("source").eqNullSafe(F.col("of"))
    )
    starts = starts.select(F.col("source").alias("of"), F.col("bucket").alias("at"), "before", "source_size", "target", "start_weight", "end_weight")

    running = Window.partitionBy("source", "bucket").orderBy("order", F.xxhash64("doc"))
    inside = F.coalesce(F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = held.withColumn("inside", inside).join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    start = lambda turn: turn * F.col("source_size") + F.col("before") + F.col("inside")
    length = lambda turn: F.least(F.round("target").cast("long") - start(turn), F.col("size"))
    turns = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: length(turn) > 0)
    ranked = ranked.withColumn("turns", turns).withColumn("lengths", F.transform("turns", length))
    shares = F.transform("turns", lambda turn: (start(turn) + length(turn) / 2) / F.col("target"))

    def position(share: Column) -> Column:
        """Progress at which the straight-line weight has used up ``share``."""
        first, change = F.col("start_weight"), F.col("end_weight") - F.col("start_weight")
        used = share * (F.col("start_weight") + F.col("end_weight")) / 2
        return 2 * used / (first + F.sqrt(F.greatest(first * first + 2 * change * used, F.lit(0.0))))

    return ranked.select(
        "doc.*",
        "source_size",
        "target",
        F.aggregate("lengths", F.lit(0).cast("long"), lambda total, taken: total + taken).alias("taken"),
        F.transform(shares, position).alias("positions"),
        "lengths",
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, range-sorted by training position:
    ``position`` and the ``length`` that it takes."""
    uses = F.inline(F.arrays_zip(F.col("positions").alias("position"), F.col("lengths").alias("length")))
    used = mixed.select(*[F.col(f"`{c}`") for c in mixed.columns if c not in (*MIXED, "position", "length")], uses)
    return used.orderBy("position", row_hash(used))
