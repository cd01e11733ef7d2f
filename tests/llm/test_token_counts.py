"""Token counts against the tokenizer's own encoding."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from bursa.llm import jobs, token_counts

TEXTS = [
    None,
    "",
    " ",
    "\n\n  x \t y\r\n",
    "don't WE'LL they're 'sup",
    "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "café 你好 \U0001f600\U0001f600  x y \x1cz",
    "a" * 50_000,
    "ab1!" * 20_000,
    " ".join(str(i * 7919) for i in range(3000)),
    "same",
    "same",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


def test_counts_equal_the_tokenizers(spark, tokenizer, monkeypatch):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts.count_tokens(docs, jobs.default_tokenizer()).collect()))
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    assert got == want
    assert token_counts.count_tokens(docs.limit(0), jobs.default_tokenizer()).count() == 0


def test_counts_of_every_kind_of_character(tokenizer):
    counter = token_counts.TokenCounter(*token_counts.read_merges(jobs.default_tokenizer()))
    texts = [f"a{c}b 1{c}2 {c}{c} {c}  {c} c" for c in map(chr, range(0, 0x30000, 11)) if not "\ud800" <= c <= "\udfff"]
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_long_texts_are_read_word_by_word(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_CHARS", 10)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    counter = token_counts.TokenCounter(*token_counts.read_merges(jobs.default_tokenizer()))
    text = "one two  three,\n four one two five 66 one"
    assert counter.count(text) == len(tokenizer.encode(text).ids)


def test_job_counts_all_documents(spark, odd, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()}
    rows = jobs.count_document_tokens(spark, odd).collect()
    want = dict(zip(texts, (len(e.ids) for e in tokenizer.encode_batch(list(texts.values()), add_special_tokens=False))))
    assert {r.doc_id: r.n_tokens for r in rows} == want and all(r.over_limit == (r.n_tokens > 512) for r in rows)
