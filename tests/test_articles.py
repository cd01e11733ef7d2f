"""Packing articles into JSON and reading them back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from bursa.functions.articles import article_from_json, article_to_json
from bursa.operators import news
from bursa.plans import news as news_jobs


def test_round_trip_on_table(spark, odd):
    rows = news_jobs.run_article_to_json(spark, odd).collect()
    src = {r._id: r for r in spark.read.parquet(f"{odd}/stock_news.parquet").collect()}
    for r in rows:
        want = {k: getattr(src[r._id], k) for k in ("judul", "konten", "tanggal_artikel")}
        assert json.loads(r.berita_json) == {k: v for k, v in want.items() if v is not None}
    back = {r._id: r for r in news_jobs.run_article_from_json(spark, odd).collect()}
    for i, s in src.items():
        assert (back[i].judul, back[i].konten, back[i].tanggal_artikel) == (
            s.judul or "",
            s.konten or "",
            s.tanggal_artikel or "",
        )


def test_bad_json_gives_empty_summary(spark):
    # Made-up JSON texts, malformed on purpose.
    df = spark.createDataFrame([("{oops",), ("[1]",), (None,), ("{}",)], "j string")
    out = df.select(news.summarize_json(F.col("j")).alias("s")).collect()
    empty = ("",) * 6
    assert [tuple(f.value for f in r.s) for r in out[:3]] == [empty] * 3
    real = tuple(f.value for f in out[3].s)
    assert real != empty and real[1] == "Perusahaan tidak terdeteksi"


def test_all_null_article_packs_to_empty_object(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b string, c string")
    (r,) = df.select(article_to_json(F.col("a"), F.col("b"), F.col("c")).alias("j")).collect()
    assert r.j == "{}"
    (back,) = df.select(article_from_json(F.lit("{}")).alias("x")).collect()
    assert tuple(back.x) == ("", "", "")


def test_summary_plan_has_no_python_worker(spark, sf001):
    df = news.summarize_news(spark.read.parquet(f"{sf001}/stock_news.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
