"""Packing and mixing: whole results, exact places and targets."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bursa.llm import jobs, mixing, packing

DOCS = "doc_id long, text string, source string"


def test_plan_uses_every_piece_once_and_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 33, 5000)
    plan = packing.plan_sequences(Counter(lengths.tolist()), 32)
    used = Counter()
    for pattern, repeats in plan:
        assert sum(n * times for n, times in pattern.items()) <= 32
        for n, times in pattern.items():
            used[n] += times * repeats
    assert used == Counter(lengths.tolist())
    assert lengths.sum() / (32 * sum(repeats for _, repeats in plan)) > 0.97


def test_least_squares_solves_an_exact_system():
    a = np.abs(np.random.default_rng(2).normal(size=(8, 20)))
    b = a @ np.maximum(np.random.default_rng(3).normal(size=20), 0)
    x = packing.non_negative_least_squares(a, b)
    assert (x >= 0).all() and np.allclose(a @ x, b, atol=1e-6)


def test_pieces_hold_the_tokens_of_their_documents(spark):
    texts = {1: "One two, three.\nFour  five", 2: None, 3: "", 4: "wörter und\tmehr. " * 40, 5: "x" * 500, 6: " a <|endoftext|> b ", 7: " " * 1_000_000}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()] + [(1, texts[1], "s")], DOCS)
    pieces = packing.cut_documents(docs, jobs.default_tokenizer(), window=64)
    packed = packing.pack_pieces(pieces.withColumn("sequence_id", F.lit("mine")), window=64).collect()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for p in (p for p in packed if p.doc_id == i):
            assert list(np.frombuffer(p.ids, "<u4")) == ids[p.start : p.start + p.length] and p.doc_tokens == len(ids)
        assert sum(p.length for p in packed if p.doc_id == i) == len(ids) * (2 if i == 1 else 1)
    for sequence in {p.sequence_id for p in packed}:
        at = 0
        for p in sorted((p for p in packed if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_packing_in_order_over_several_stretches(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_ROWS", 500)
    rows = [(i, int(n), i / 3000) for i, n in enumerate(np.random.default_rng(5).integers(1, 65, 3000))]
    pieces = spark.createDataFrame(rows + [(3000, 64, None), (3001, 1, 1.0)], "id long, length int, position double")
    got = packing.pack_in_order(pieces, "position", window=64, step=1).collect()
    assert sorted(r.id for r in got) == list(range(3002))
    sequences: dict[int, list] = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sum(p.length for p in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sum(p.length for p in s) <= 64 for s in sequences.values())
    assert sum(r.length for r in got) > 0.95 * 64 * len(sequences)
    assert all(abs(r.sequence_id / len(sequences) - (r.position or 0)) < 0.1 for r in got)
    assert packing.pack_in_order(pieces.limit(0), "position").count() == 0


def test_packing_an_empty_table(spark):
    assert jobs.pack(spark.createDataFrame([], DOCS)).count() == 0


def test_checksums_match_the_ids(spark):
    row = jobs.pack(spark.createDataFrame([(7, "abc", None)], DOCS)).first()
    ids = Tokenizer.from_file(jobs.default_tokenizer()).encode("abc", add_special_tokens=False).ids + [1]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def _mixed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    return mixing.mix_sources(docs, jobs.source_weights(docs), "size")


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, ["a", "b", "c", None][min(3, i % 7)], 5 + i % 13, "old") for i in range(4000)] + [(None, "b", None, None), (1, "a", 0, None)]
    mixed = _mixed(spark, rows)
    got = mixed.collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * (r.size or 0) for r in got)
    total = sum(r[2] or 0 for r in rows)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r.taken for r in got if r.source == source) == round(target)
    assert all(len(r.positions) == len(r.lengths) and sum(r.lengths) == r.taken for r in got)
    assert sum(any(n < r.size for n in r.lengths) for r in got) <= len(targets)
    again = _mixed(spark, rows[::-1]).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))


def test_limits_hand_the_excess_on(spark):
    # a wants 5/8 of 1000 but has 100, so it stops at 300; b and c share 700 by 2 to 1.
    mixed = _mixed(spark, [(i, s, n, "") for i, (s, n) in enumerate([("a", 100), ("b", 450), ("c", 450)])])
    assert {r.source: round(r.target, 6) for r in mixed.collect()} == {"a": 300, "b": round(1400 / 3, 6), "c": round(700 / 3, 6)}


def test_fading_sources_come_early(spark):
    rows = [(i, "ab"[i % 2], 1, "") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, other string")
    weights = spark.createDataFrame([("a", 2.0, 0.0), ("b", 0.0, 2.0)], "source string, start_weight double, end_weight double")
    order = mixing.training_order(mixing.mix_sources(docs, weights, "size")).select("source", "position").collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    # Half-way the fading source has used 3/4 of its share.
    assert sum(r.source == "a" for r in order if r.position < 0.5) == pytest.approx(1500, abs=2)


def test_mixing_an_empty_table(spark):
    assert _mixed(spark, []).count() == 0


def test_first_words_end_with_a_word(spark):
    rows = spark.createDataFrame([(" a\u00a0b  c\td ", n) for n in (1, 2, 3, 9)], "t string, n int")
    assert [r[0] for r in rows.select(mixing.first_words(F.col("t"), F.col("n"))).collect()] == [" a\u00a0b", " a\u00a0b  c", " a\u00a0b  c\td", " a\u00a0b  c\td "]


def test_word_count_uses_ascii_space_only(spark):
    rows = spark.createDataFrame([("a b c\td",), (" \n",), (None,)], "t string")
    assert [r[0] for r in rows.select(mixing.word_count(F.col("t"))).collect()] == [3, 0, 0]
