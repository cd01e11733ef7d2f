"""Packing of token pieces into training sequences of a fixed window.

Documents are cut into whole windows and one remainder.  The remainders are
counted by length, in steps of a few tokens.  All combinations of up to three
lengths that fill the window are enumerated, and a non-negative least-squares
fit of their repeat counts to the histogram says how often to use each.  The
counts are rounded, and what is left over is packed greedily: always the
longest length that still fits.

The plan depends on the histogram alone, which has one row per length step
whatever the size of the corpus.  Every piece then finds its sequence from its
rank among the pieces of its length; ranks come from counts per bucket, so no
task ranks all pieces of a common length.

Pieces with a place in training are packed in that order instead: training is
cut into stretches of some thousand pieces, each stretch gets a plan of its own,
and its sequences are numbered by the places of their pieces.

Null texts count as empty ones and give one piece with the end token.  Equal
documents, or equal ids, are packed each on its own.  An empty table gives no
sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bursa.llm.tables import row_hash, written
from bursa.llm.token_counts import byte_letters, is_plain

WINDOW = 2048
STEP = 8
BUCKET_ROWS = 5_000
#: Most and fewest pieces of a stretch of training, which one task packs, and
#: the number of stretches that a small corpus is cut into between these limits.
STRETCH_ROWS, LEAST_ROWS, STRETCHES = 10_000, 1_000, 16
#: How often pieces of a stretch change seats.
ROUNDS = 5
#: How a byte-level tokenizer splits a text before it merges pairs.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """The tokenizer that a file defines.  Special strings in a text are special
    tokens.  A plain byte-level one is run by a library that gives the same ids
    in a third of the time, save for texts it refuses, such as a million
    blanks in a row."""

    def __init__(self, definition: str):
        self._tokenizer, self._fast = Tokenizer.from_str(definition), None
        parsed = json.loads(definition)
        if is_plain(parsed):
            ids = parsed["model"]["vocab"]
            merged = [ids[(pair if isinstance(pair, str) else "".join(pair)).replace(" ", "")] for pair in parsed["model"]["merges"]]
            if merged == sorted(merged):  # an id tells when its pair is merged
                bytes_of = {ord(letter): byte for byte, letter in byte_letters().items()}
                ranks = {token.translate(bytes_of).encode("latin-1"): number for token, number in ids.items()}
                specials = {token["content"]: token["id"] for token in parsed["added_tokens"]}
                ranks = {token: number for token, number in ranks.items() if number not in specials.values()}
                self._fast = tiktoken.Encoding("plain", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=specials)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                pass
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = 1,
) -> DataFrame:
    """Token pieces of at most ``window`` tokens: the document's id, ``start``
    (its ids before the piece), ``length``, ``doc_tokens`` and ``ids`` (the
    piece's ids as little-endian unsigned 32-bit numbers).  Each document ends
    with ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encoder.encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                    for start in range(0, len(tokens), 4 * window):
                        piece = tokens[start : start + 4 * window]
                        rows.append(row)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(tokens) // 4)
                        ids.append(piece)
                if rows:
                    columns = [part.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in (starts, lengths, totals))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def combinations(units: int) -> np.ndarray:
    """Every multiset of one to three lengths in 1..units that adds up to
    ``units``: a row of three lengths each, 0 where there are fewer."""
    found = [(units, 0, 0)]
    found += [(a, units - a, 0) for a in range(units - 1, (units - 1) // 2, -1)]
    for a in range(units - 2, 0, -1):
        for b in range(min(a, units - a - 1), 0, -1):
            c = units - a - b
            if c > b:
                break
            found.append((a, b, c))
    return np.array(found)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while active.any():
            s = np.zeros_like(x)
            part = a[:, active]
            try:
                s[active] = np.linalg.solve(part.T @ part, part.T @ b)
            except np.linalg.LinAlgError:  # columns that depend on one another
                s[active] = np.linalg.lstsq(part, b, rcond=None)[0]
            low = active & (s <= tolerance)
            if not low.any():
                x = s
                break
            step = np.min(x[low] / np.maximum(x[low] - s[low], 1e-300))
            x += step * (s - x)
            active &= x > tolerance
            x[~active] = 0
    return x


def plan_sequences(histogram: dict[int, int], units: int) -> list[tuple[dict[int, int], int]]:
    """How to fill sequences of ``units``: (pieces of each length, repeats)
    pairs that use every piece of ``histogram`` exactly once."""
    left = np.zeros(units + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] += count
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: dict[int, int], repeats: int) -> None:
        if repeats > 0:
            plan.append((pattern, repeats))
            for length, times in pattern.items():
                left[length] -= times * repeats

    use({units: 1}, int(left[units]))
    if left.any():
        choices = combinations(units)[1:]
        choices = choices[(left[choices] > 0).all(axis=1, where=choices > 0)]
        fits = np.zeros((units + 1, len(choices)))
        for part in choices.T:
            np.add.at(fits, (part, np.arange(len(choices))), part > 0)
        total = left.sum()
        wanted = non_negative_least_squares(fits[1:], left[1:] / total) * total if len(choices) else np.zeros(0)
        for i in np.argsort(-wanted):
            lengths, times = np.unique(choices[i][choices[i] > 0], return_counts=True)
            repeats = min(int(round(wanted[i])), int((left[lengths] // times).min()))
            use(dict(zip(lengths.tolist(), times.tolist())), repeats)
    while left.any():
        room, pattern = units, {}
        while room > 0 and len(there := np.flatnonzero(left[1 : room + 1])):
            length = int(there[-1]) + 1
            times = min(room // length, int(left[length]) - pattern.get(length, 0))
            if times <= 0:
                # Every piece of this length is in the pattern; look at shorter ones.
                shorter = [int(x) + 1 for x in there if int(left[x + 1]) > pattern.get(int(x) + 1, 0)]
                if not shorter:
                    break
                length = shorter[-1]
                times = min(room // length, int(left[length]) - pattern.get(length, 0))
            pattern[length] = pattern.get(length, 0) + times
            room -= times * length
        use(pattern, int(min(left[x] // n for x, n in pattern.items())))
    return plan


def pack_pieces(pieces: DataFrame, length_col: str = "length", window: int = WINDOW, step: int = STEP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its
    sequence.  Pieces longer than ``window`` aren't allowed; other columns,
    save any of those two names, are carried along."""
    pieces = pieces.drop("sequence_id", "offset")
    held = pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece"),
        F.col(length_col).cast("long").alias("length"),
        F.ceil(F.col(length_col) / step).cast("int").alias("units"),
        row_hash(pieces).alias("key"),
    )
    held = written(held, "pieces")
    histogram = {r["units"]: r["count"] for r in held.groupBy("units").count().collect()}
    spans: list[tuple[int, int, int, int, int]] = []
    taken, sequence = dict.fromkeys(histogram, 0), 0
    for pattern, repeats in plan_sequences(histogram, -(-window // step)):
        for length, times in pattern.items():
            spans.append((length, taken[length], taken[length] + times * repeats, repeats, sequence))
            taken[length] += times * repeats
        sequence += repeats
    spark = pieces.sparkSession
    places = spark.createDataFrame(spans, "units int, low long, high long, repeats long, first long")
    places = places.groupBy("units").agg(F.sort_array(F.collect_list(F.struct("low", "high", "repeats", "first"))).alias("spans"))

    buckets = max(1, -(-max(histogram.values(), default=1) // BUCKET_ROWS))
    held = held.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    before = Window.partitionBy("units").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("units", "bucket").count().select(
        "units", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    in_bucket = Window.partitionBy("units", "bucket").orderBy("key")
    ranked = held.withColumn("rank", F.row_number().over(in_bucket) - 1).join(starts, ["units", "bucket"])
    ranked = ranked.join(F.broadcast(places), "units").withColumn("rank", F.col("rank") + F.col("before"))
    span = F.filter("spans", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"]))[0]
    placed = ranked.withColumn("span", span).select(
        "piece", "length", "key", (F.col("span.first") + (F.col("rank") - F.col("span.low")) % F.col("span.repeats")).alias("sequence_id")
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset")
    return placed.select("piece.*", "sequence_id", offset)


def fill_in_order(lengths: np.ndarray, places: np.ndarray, window: int = WINDOW, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece.  The repeats of a
    pattern are spread evenly over the pieces of each length in the order of
    ``places``.  Pieces of a length then change seats, so that each comes to
    others of about its place."""
    units = -(-lengths // step)
    slots, first = [], 0
    for pattern, repeats in plan_sequences(dict(zip(*(x.tolist() for x in np.unique(units, return_counts=True)))), -(-window // step)):
        for length, times in pattern.items():
            turn = np.repeat(np.arange(repeats), times)
            slots.append((np.full(len(turn), length), (turn + 0.5) / repeats, first + turn))
        first += repeats
    of_length, progress, sequence = (np.concatenate(x) for x in zip(*slots))
    found, by_place = np.empty(len(lengths), np.int64), np.lexsort((places, units))
    for _ in range(ROUNDS):
        found[by_place] = sequence[np.lexsort((sequence, progress, of_length))]
        mean = np.bincount(found, places) / np.bincount(found)
        progress = mean[sequence]
    number = np.empty(first, np.int64)
    number[np.argsort(mean, kind="stable")] = np.arange(first)
    found = number[found]
    order = np.lexsort((places, found))
    before = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = before - before[np.searchsorted(found[order], found[order])]
    return found, offsets


def pack_in_order(pieces: DataFrame, position_col: str, length_col: str = "length", window: int = WINDOW, step: int = STEP) -> DataFrame:
    """Like ``pack_pieces``, but sequences follow one another as their pieces do
    by ``position_col``, their place in training from 0 to 1."""
    pieces = pieces.drop("sequence_id", "offset")
    place = F.least(F.greatest(F.coalesce(F.col(position_col).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    held = pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece"),
        F.col(length_col).cast("long").alias("length"),
        place.alias("place"),
        row_hash(pieces).alias("key"),
    )
    held = written(held, "pieces")
    rows = held.count()
    stretches = max(1, -(-rows // STRETCH_ROWS), min(STRETCHES, rows // LEAST_ROWS))
    held = held.withColumn("stretch", F.least(F.floor(F.col("place") * stretches), F.lit(stretches - 1)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        histogram = dict(zip(table["units"].to_pylist(), table["count"].to_pylist()))
        sequences = sum(repeats for _, repeats in plan_sequences(histogram, -(-window // step)))
        return pa.table({"stretch": table["stretch"][:1], "sequences": pa.array([sequences], pa.int64())})

    # The lengths alone tell how many sequences a stretch has, and so where the next one starts to number.
    histograms = held.groupBy("stretch", F.ceil(F.col("length") / step).cast("int").alias("units")).count()
    firsts, total = {}, 0
    for row in sorted(histograms.groupBy("stretch").applyInArrow(count, "stretch int, sequences long").collect()):
        firsts[row.stretch] = total
        total += row.sequences

    def pack(table: pa.Table) -> pa.Table:
        length, place, key = (table[c].to_numpy() for c in ("length", "place", "key"))
        order = np.lexsort((key, place))  # the same in every attempt of a task
        sequence, offset = fill_in_order(length[order], place[order], window, step)
        out = np.lexsort((offset, sequence))
        numbers = pa.array(sequence[out] + firsts[table["stretch"][0].as_py()])
        packed = table.select(["piece"]).take(pa.array(order[out]))
        return packed.append_column("sequence_id", numbers).append_column("offset", pa.array(offset[out]))

    schema = held.select("piece", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return held.groupBy("stretch").applyInArrow(pack, schema).select("piece.*", "sequence_id", "offset")
