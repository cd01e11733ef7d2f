"""Price jobs: hand-worked rollups, the store refresh, packing, upserts and
session independence."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pyspark.sql import functions as F

from bursa import schemas
from bursa.operators import prices
from bursa.plans import prices as price_jobs
from bursa.sources.tables import read_table

UTC = dt.timezone.utc
JKT = dt.timezone(dt.timedelta(hours=7))


def _bars(spark, rows):
    full = [(t, d, o, h, lo, c, v, 0.0, 0.0, dt.datetime(2025, 1, 1, tzinfo=UTC)) for t, d, o, h, lo, c, v in rows]
    return spark.createDataFrame(full, schemas.PRICE_BARS)


def _jkt(y, m, d):
    return dt.datetime(y, m, d, tzinfo=JKT)


HAND_BARS = [
    ("AAAA.JK", _jkt(2023, 12, 29), 100.0, 110.0, 90.0, 105.0, 1000),
    ("AAAA.JK", _jkt(2024, 1, 2), 110.0, 120.0, 100.0, 115.0, 2000),
    ("AAAA.JK", _jkt(2024, 1, 3), 120.0, 130.0, 110.0, 125.0, 4000),
    ("AAAA.JK", _jkt(2024, 2, 1), 130.0, 140.0, 120.0, None, 0),
    ("bbbb.jk", _jkt(2024, 1, 2), 50.0, 55.0, 45.0, 52.0, 10),
    ("AAAA.JK", None, 1.0, 1.0, 1.0, 1.0, 1),
]


def test_hand_worked_rollups(spark):
    bars = _bars(spark, HAND_BARS)
    monthly = {(r.ticker, r.Month): r for r in prices.monthly_rollup(bars).collect()}
    jan = monthly[("AAAA.JK", dt.date(2024, 1, 1))]
    assert (jan.Avg_Open, jan.Avg_Close, jan.Avg_High, jan.Avg_Low, jan.Avg_Volume) == (115, 120, 125, 105, 3000)
    feb = monthly[("AAAA.JK", dt.date(2024, 2, 1))]
    assert feb.Avg_Close is None and feb.Avg_Volume == 0
    assert ("BBBB.JK", dt.date(2024, 1, 1)) in monthly
    yearly = {(r.ticker, r.Year): r for r in prices.yearly_rollup(bars).collect()}
    y = yearly[("AAAA.JK", dt.date(2024, 1, 1))]
    assert (y.Avg_Open, y.Avg_Close, y.Avg_High, y.Avg_Low, y.Avg_Volume) == (120, 120, 130, 110, 2000)


def test_jakarta_new_year_in_any_session_zone(spark):
    bars = _bars(spark, [("X.JK", _jkt(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            (row,) = prices.yearly_rollup(bars).collect()
            assert row.Year == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_one_pass_rollups_equal_direct_rollups(spark, sf001):
    bars = read_table(spark, sf001, "price_bars")
    long = {(r.interval, r.ticker, r.period): r for r in prices.all_rollups(bars).collect()}
    n = 0
    for interval, name in schemas.PERIOD_NAMES.items():
        for r in prices.rollup(bars, interval).collect():
            other = long[(interval, r.ticker, r[name])]
            for c in schemas.AVG_COLUMNS:
                a, b = r[c], other[c]
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, nan_ok=True)
            n += 1
    assert n == len(long)


def test_pack_then_unpack_is_identity(spark, sf001):
    bars = read_table(spark, sf001, "price_bars")
    long = prices.all_rollups(bars)
    packed = prices.pack_series(long, price_jobs.SAVED_AT)
    for r in packed.select("data").collect():
        periods = [e.period for e in r.data]
        assert periods == sorted(periods)
    back = packed.select("ticker", "interval", F.inline("data"))
    assert back.exceptAll(long).count() == 0 and long.exceptAll(back).count() == 0


def _rows(df):
    """Rows as sorted text, so that NaN compares equal to NaN."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_refresh_replaces_only_recomputed_keys(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    price_jobs.seed_store(spark, sf001, out)
    bars = read_table(spark, sf001, "price_bars")
    one = "QBNK.JK"
    before = _rows(price_jobs.read_store(spark, out).where(F.col("ticker") != one))
    price_jobs.refresh_store(spark, bars, out, [one])
    after = price_jobs.read_store(spark, out)
    assert _rows(after.where(F.col("ticker") != one)) == before
    mine = after.where(F.col("ticker") == one)
    assert {r[0] for r in mine.select("saved_at").distinct().collect()} == {price_jobs.SAVED_AT.replace(tzinfo=None)}
    assert {r.interval for r in mine.select("interval").distinct().collect()} == set(schemas.INTERVALS)
    snapshot = _rows(after)
    price_jobs.refresh_store(spark, bars, out, [one])
    assert _rows(price_jobs.read_store(spark, out)) == snapshot


def test_refresh_of_ticker_without_bars_keeps_old_series(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    price_jobs.seed_store(spark, sf001, out)
    before = _rows(price_jobs.read_store(spark, out))
    bars = read_table(spark, sf001, "price_bars")
    price_jobs.refresh_store(spark, bars, out, ["NONE.JK"])
    assert _rows(price_jobs.read_store(spark, out)) == before


def test_upsert_in_batches_equals_one_merge(spark, sf001):
    bars = read_table(spark, sf001, "price_bars")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = F.lit(dt.datetime(2020, 1, 1, tzinfo=UTC))
    price_jobs.upsert_bars(spark, bars.where(F.col("ingested_at") >= cut), f"{root}/t")
    price_jobs.upsert_bars(spark, bars.where(F.col("ingested_at") < cut), f"{root}/t")
    price_jobs.upsert_bars(spark, bars, f"{root}/t")
    batched = price_jobs.read_bar_table(spark, f"{root}/t")
    once = prices.latest_landing(bars)
    assert batched.exceptAll(once).count() == 0 and once.exceptAll(batched).count() == 0


def test_distinct_tickers_within_five_percent(spark, sf001):
    approx = {r.year: r.tickers for r in price_jobs.run_distinct_tickers_approx(spark, sf001).collect()}
    bars = prices.dated_bars(read_table(spark, sf001, "price_bars"))
    exact = {r.y: r.n for r in bars.groupBy(F.year("day").alias("y")).agg(F.count_distinct("ticker").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_select_history_pushes_day_window_to_scan(spark, sf001):
    df = price_jobs.run_select_price_history(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(Date" in plan


def test_upsert_finishes_what_a_stopped_run_left(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    bars = read_table(spark, sf001, "price_bars")
    price_jobs.upsert_bars(spark, bars, table)
    whole = price_jobs.read_bar_table(spark, table)
    month = spark.read.parquet(table).select("bar_month").first()[0]
    # A run that stopped after removing a month, with its replacement ready.
    kept = prices.latest_landing(bars).withColumn("bar_month", F.trunc(F.to_date(F.from_utc_timestamp("Date", "Asia/Jakarta")), "month"))
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    kept.where(F.col("bar_month") != F.lit(month)).write.partitionBy("bar_month").parquet(other)
    kept.where(F.col("bar_month") == F.lit(month)).write.partitionBy("bar_month").parquet(f"{other}.pending")
    price_jobs.upsert_bars(spark, bars.limit(0), other)
    again = price_jobs.read_bar_table(spark, other)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    assert spark.read.schema(price_jobs.BAR_TABLE).parquet(f"{other}.pending").count() == 0


def test_late_merge_is_repeatable_and_narrow(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    bars = read_table(spark, sf001, "price_bars")
    late = F.col("ingested_at") >= F.lit(price_jobs.LATE_CUTOFF)
    first = prices.period_partials(bars.where(~late), "monthly").withColumnRenamed("period", "Month")
    first.withColumn("batch", F.lit(0).cast("long")).write.partitionBy("batch").parquet(table)
    for _ in range(2):
        price_jobs.merge_late_bars(spark, bars.where(late), table, 1)
    state = spark.read.parquet(table)
    assert state.where("batch = 1").count() == prices.period_partials(bars.where(late), "monthly").count()
    assert price_jobs.current_months(state).agg(F.sum("bars")).first()[0] == bars.where("Date is not null").count()


def test_more_bars_are_packed_in_more_tasks(spark, tiny, monkeypatch):
    bars = read_table(spark, tiny, "price_bars")
    whole = prices.pack_series(prices.all_rollups(bars), price_jobs.SAVED_AT).select("ticker", "interval", F.size("data")).collect()
    monkeypatch.setattr(prices, "TASK_BARS", bars.count() // 20)
    packed = prices.pack_series(prices.all_rollups(bars), price_jobs.SAVED_AT)
    assert packed.rdd.getNumPartitions() >= 20
    assert sorted(packed.select("ticker", "interval", F.size("data")).collect()) == sorted(whole)
