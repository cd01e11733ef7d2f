"""Streaming jobs: final results equal the batch jobs, and a restart on the
same checkpoint neither drops nor repeats input."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from bursa.operators import filings, news
from bursa.plans.filings import filings_store_schema
from bursa.sources.tables import read, read_table
from bursa.streaming import bars_stream, filings_stream, news_stream


def _landing(tables_dir: str, names: list[str]) -> str:
    """A landing folder holding copies of some tables."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n in names:
        shutil.copy(f"{tables_dir}/{n}.parquet", f"{folder}/{n}.parquet")
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_filings_stream_restart_is_exactly_once(spark, sf001):
    land = _landing(sf001, ["filings"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    filings_stream.start_filings_stream(spark, land, f"{out}/store", f"{out}/ck", "filings*").awaitTermination()
    first = read(spark, f"{out}/store", filings_store_schema()).count()
    # A second file lands; a restart on the same checkpoint picks up only it.
    shutil.copy(f"{land}/filings.parquet", f"{land}/filings_2.parquet")
    filings_stream.start_filings_stream(spark, land, f"{out}/store", f"{out}/ck", "filings*").awaitTermination()
    filings_stream.start_filings_stream(spark, land, f"{out}/store", f"{out}/ck", "filings*").awaitTermination()
    store = read(spark, f"{out}/store", filings_store_schema())
    batch = filings.enrich(read_table(spark, sf001, "filings"))
    assert store.count() == 2 * first == 2 * batch.count()
    assert _same(store, batch.unionByName(batch))


def test_news_stream_covers_both_feeds_once(spark, sf001):
    land = _landing(sf001, ["stock_news", "market_news"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        news_stream.start_news_stream(spark, land, f"{out}/store", f"{out}/ck").awaitTermination()
    got = read(spark, f"{out}/store", news_stream.stream_schema())
    stock = news.summarize_news(read_table(spark, sf001, "stock_news")).select(F.lit("stock").alias("feed"), "*")
    market = news.summarize_news(read_table(spark, sf001, "market_news")).select(F.lit("market").alias("feed"), "*")
    assert _same(got, stock.unionByName(market))


def test_bars_stream_rollup_after_restart(spark, sf001):
    land, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in range(2):  # days get more bars from files that land before the restart
        some = read_table(spark, sf001, "price_bars").where(F.pmod(F.hash("ticker", "Date", "Close"), F.lit(2)) == part)
        parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        some.repartition(3).write.mode("overwrite").parquet(parts)
        for i, file in enumerate(sorted(glob.glob(f"{parts}/part-*"))):
            shutil.copy(file, f"{land}/price_bars_{part}_{i}.parquet")
        for q in bars_stream.start_bars_stream(spark, land, out, "price_bars*"):
            q.awaitTermination()
    got = bars_stream.current_daily(spark, out)
    bars = read_table(spark, sf001, "price_bars").where(F.col("Date").isNotNull())
    late = bars.where(bars_stream.is_late())
    assert spark.read.parquet(f"{out}/late_bars").count() == late.count()
    assert got.agg(F.sum("bars")).first()[0] == bars.count() - late.count()


def test_tables_that_are_folders_of_files_are_streamed_whole(spark, tiny):
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("price_bars", "stock_news", "market_news", "filings"):
        read_table(spark, tiny, name).repartition(3).write.parquet(f"{land}/{name}.parquet")
    bars = read_table(spark, tiny, "price_bars").where(F.col("Date").isNotNull() & ~bars_stream.is_late())
    assert bars_stream.run_bars_stream_daily_rollup(spark, land).agg(F.sum("bars")).first()[0] == bars.count() > 0
    articles = sum(read_table(spark, tiny, name).count() for name in ("stock_news", "market_news"))
    assert news_stream.run_news_stream_summarize(spark, land).count() == articles > 0
    assert filings_stream.run_filings_stream_enrich(spark, land).count() == filings.enrich(read_table(spark, tiny, "filings")).count() > 0
