"""Near-duplicate texts by order MinHash.

A text becomes the sequence of its runs of five words, each labelled with how
often it has occurred before.  A sketch takes the few labelled runs with the
smallest hashes and keeps them in the order of the text, so texts share it when
they share content in the same order.

First each text is compared with one other: the most central text of its most
common sketch, the one whose sketches the most texts share, so the least edited
of a family of copies.  That joins most of a family with one comparison a text.
From then on only texts of different groups are compared: pair by pair where a
few texts have an equal sketch, and through an index where many have.

Where texts with an equal sketch are still in different groups after that, every
pair from two groups is looked at: an index of their runs counts what two texts
have in common, and those with enough are aligned.  Large sets are dealt to parts,
and every two parts meet in a task.

A comparison aligns two texts inside a band around the diagonal.  With m runs
matched in order out of a and b, their similarity is m / (a + b - m), the share
of five-word runs that both have.  Verified pairs are links, and the connected
components are the groups.

Words are compared in lower case without punctuation.  Equal texts are compared
once.  Texts shorter than five words form a single run.  Null texts and texts
without words resemble nothing.  Rows without an id are returned in no group.
Rows that share an id share a group.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursa.llm.components import connected_components
from bursa.llm.tables import written

WORDS, LEAST = 5, 0.8
#: Sketches per text and runs in each.  A pair at the least similarity shares a
#: sketch with a probability of about 0.8 ** 3, and so one of 14 almost surely.
SKETCHES, KEPT = 14, 3
#: Pairs that agree in fewer smallest hashes aren't aligned; at a similarity of
#: 0.8 fewer than one pair in two hundred thousand has so few.
AGREEING = 4
#: Texts with an equal sketch that are compared pair by pair, if there are no more.
SMALL = 5
#: Texts in a part of a large set with an equal sketch.
PART = 1000
#: Widest shift of a matching run, as a share of the longer text.
BAND = 0.25

WORD = re.compile(r"\w+")
_MIX = np.random.default_rng(20250101).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(text: str | None) -> np.ndarray:
    """Hashes of the runs of five words with their occurrence, in text order."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for at in range(min(WORDS, len(words))):
        runs = (runs ^ hashes[at : at + count]) * _MIX[at]
        runs ^= runs >> np.uint64(31)
    order = np.argsort(runs, kind="stable")
    again = runs[order[1:]] == runs[order[:-1]]
    if again.any():
        starts = np.maximum.accumulate(np.where(np.concatenate([[False], again]), 0, np.arange(count)))
        runs[order] += (np.arange(count) - starts).astype(np.uint64) * _MIX[WORDS]
    return runs


def sketches(runs: np.ndarray) -> tuple[list[int], list[int]]:
    """The sketches and, for each, the smallest hash alone."""
    whole, least = [], []
    for factor in _MIX[8 : 8 + SKETCHES]:
        hashes = runs * factor
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX[7]
        kept = np.argpartition(hashes, KEPT - 1)[:KEPT] if len(hashes) > KEPT else np.arange(len(hashes))
        value = np.uint64(0)
        for x in hashes[np.sort(kept)]:
            value = (value ^ x) * _MIX[6]
            value ^= value >> np.uint64(29)
        whole.append(int(value.astype(np.int64)))
        least.append(int(hashes[kept].min() >> np.uint64(33)))
    return whole, least


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sequences of labelled runs, matched in order."""
    if not len(a) or not len(b):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= BAND * max(len(a), len(b)) + 1
    steps = in_b[near][np.argsort(in_a[near])]
    if len(steps) > 1 and (np.diff(steps) < 0).any():
        ends: list[int] = []
        for step in steps.tolist():  # longest rising subsequence
            at = bisect_left(ends, step)
            ends[at : at + 1] = [step]
        matched = len(ends)
    else:
        matched = len(steps)
    return matched / (len(a) + len(b) - matched)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                rows, digests, whole, least = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    runs = labelled_runs(text.as_py())
                    if len(runs):
                        rows.append(row)
                        digests.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                        sketch, smallest = sketches(runs)
                        whole.append(sketch)
                        least.append(smallest)
                columns = [pa.array(digests, pa.binary()), pa.array(whole, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), *columns], names=["id", "digest", "whole", "least"])


def _neighbours(first: int, before: int):
    """Pairs of each row with the ``first`` ones of its sketch and with those
    ``before`` it, unless they are in one group."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, firsts, last = None, [], deque(maxlen=before)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2000):
                pairs = []
                for sketch, value, ident, least, group in zip(*(c.to_pylist() for c in batch.slice(lo, 2000).columns)):
                    if key != (sketch, value):
                        key, firsts = (sketch, value), []
                        last.clear()
                    for other, hashes, joined in (*firsts, *last):
                        if joined != group and sum(map(int.__eq__, hashes, least)) >= AGREEING:
                            pairs.append((min(ident, other), max(ident, other)))
                    (firsts if len(firsts) < first else last).append((ident, least, group))
                pairs = list(dict.fromkeys(pairs))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return pair


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[str | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        with np.errstate(over="ignore"):
            for batch in batches:
                for lo in range(0, batch.num_rows, 200):
                    part, good = batch.slice(lo, 200), []
                    for row in range(part.num_rows):
                        one, other = part.column(2)[row].as_py(), part.column(3)[row].as_py()
                        if known[0] != one:
                            known = (one, labelled_runs(one))
                        if alignment(known[1], labelled_runs(other)) >= least:
                            good.append(row)
                    yield pa.RecordBatch.from_arrays([part.column(i).take(pa.array(good, pa.int64())) for i in (0, 1)], names=["a", "b"])

    return verify


def _joined(least: float):
    """Links that join the groups in a set of texts: for any two similar texts,
    those with the groups given make them one group."""

    def join(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        links = []
        with np.errstate(over="ignore"):
            runs = [labelled_runs(text.as_py()) for text in table["text"]]
        sizes = np.array([len(x) for x in runs])
        codes = np.unique(np.concatenate(runs), return_inverse=True)[1]
        holders = np.repeat(np.arange(len(runs)), sizes)[np.argsort(codes, kind="stable")]
        ends = np.cumsum(np.bincount(codes))
        starts, firsts = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes) - sizes
        # Every pair from two groups has a text outside the largest one.
        for one in np.flatnonzero((groups != np.bincount(groups).argmax()) & (sizes > 0)):
            own = codes[firsts[one] : firsts[one] + sizes[one]]
            common = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[own], ends[own])]), minlength=len(runs))
            enough = common >= least * (sizes[one] + sizes - common)
            for other in np.flatnonzero(enough & (groups != groups[one])):
                if groups[other] != groups[one] and alignment(runs[one], runs[other]) >= least:
                    links.append((ids[one], ids[other]))
                    groups[groups == groups[other]] = groups[one]
        return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})

    return join


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    one, other = texts.toDF("a", "one"), texts.toDF("b", "other")
    compared = pairs.hint("merge").join(one, "a").hint("merge").join(other, "b").select("a", "b", "one", "other")
    return written(compared.mapInArrow(_verified(least), "a long, b long"), "links")


def _grouped(held: DataFrame, links: DataFrame) -> DataFrame:
    """``held`` with each text's ``component``, its group by ``links``."""
    joined = held.drop("component").join(connected_components(links), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _links_between(held: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between groups of ``links`` that share a sketch."""
    large = _grouped(held.where(F.col("sharing") > SMALL).select("sketch", "value", "id", "sharing"), links)
    large = written(large, "large_sketches")
    mixed = large.groupBy("sketch", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    parts = F.ceil(F.col("sharing") / PART).cast("int")
    dealt = large.join(mixed.select("sketch", "value"), ["sketch", "value"]).withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
    dealt = dealt.select("sketch", "value", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "id", "component")
    return dealt.hint("merge").join(texts, "id").groupBy("sketch", "value", "one", "two").applyInArrow(_joined(least), "a long, b long")


def group_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """Per row of ``docs``: its id, ``group_id`` (the smallest id of its group)
    and ``kept``, true for the one document of each group that stays."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    usable = texts.where("id is not null and text is not null")
    found = written(usable.mapInArrow(_sketched, "id long, digest binary, whole array<long>, least array<int>"), "sketches")
    firsts = written(found.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_texts")
    distinct = written(found.join(firsts.select("digest", F.col("first").alias("id")), ["digest", "id"]).dropDuplicates(["digest"]), "distinct_sketches")
    rows = distinct.select("digest", F.posexplode("whole").alias("sketch", "value"))
    shared = written(rows.groupBy("sketch", "value").agg(F.count("*").alias("sharing")).where("sharing > 1"), "shared_sketches")
    # Each sketch sorts by the hashes after its own first, so a text meets others in each.
    turned = F.concat(F.slice("least", F.col("sketch") + 2, F.lit(SKETCHES)), F.slice("least", F.lit(1), F.col("sketch") + 1))
    held = rows.join(shared, ["sketch", "value"]).join(distinct.select("digest", "id", "least"), "digest")
    held = held.withColumn("central", F.sum("sharing").over(Window.partitionBy("digest")))
    held = written(held.select("sketch", "value", "id", turned.alias("least"), "sharing", "central"), "held_sketches")
    # Texts and sketches grow alike, so they are merged at every size and never broadcast.
    wanted = held.select("id").distinct().hint("merge")
    kept = written(usable.join(wanted, "id", "left_semi"), "sketched_texts")

    columns = ("sketch", "value", "id", "least", "component")
    commonest = Window.partitionBy("id").orderBy(F.desc("sharing"), "sketch")
    once = held.withColumn("turn", F.row_number().over(commonest)).where("turn = 1").withColumn("component", F.col("id"))
    # Large sets are spread by id, so each part has a central text.
    once = once.repartitionByRange("sketch", "value", F.xxhash64("id")).sortWithinPartitions("sketch", "value", F.desc("central"), "id")
    pairs = once.select(*columns).mapInArrow(_neighbours(1, 0), "a long, b long")
    links = _similar(written(pairs, "first_candidates"), kept, least)

    small = _grouped(held.where(F.col("sharing") <= SMALL), links).select(*columns)
    small = small.repartitionByRange("sketch", "value").sortWithinPartitions("sketch", "value", "id")
    pairs = written(small.mapInArrow(_neighbours(0, SMALL - 1), "a long, b long").distinct(), "candidates")
    links = written(links.unionByName(_similar(pairs, kept, least)), "links")
    links = links.unionByName(_links_between(held, links, kept, least))
    copies = found.select("digest", "id").join(firsts.where("copies > 1"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(copies))
    return texts.select("id").join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
