"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from bursa.llm import jobs

DOCS = "doc_id long, text string, source string, position double"


def test_sequences_hold_token_ids(spark):
    texts = {1: "One two three.", 2: "Prices rose again. " * 900}
    docs = spark.createDataFrame([(i, t, "s", 0.5) for i, t in texts.items()], DOCS)
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_sequences_follow_the_mixture(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(["word"] * int(n)), "abc"[i % 3]) for i, n in enumerate(rng.integers(20, 1500, 1500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").cache()
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sum(r.start == 0 for r in packed) == mixed.count()
    ids = np.array([r.sequence_id for r in packed])
    positions = np.array([r.position for r in packed])
    assert set(ids.tolist()) == set(range(ids.max() + 1))
    assert np.corrcoef(ids, positions)[0, 1] > 0.9


def test_one_row_of_equal_documents_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (3, three), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (None, two), (2, three), (4, None)]))
