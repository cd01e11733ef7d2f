"""Splits, risk, gaps, the market index and news, worked by hand and with NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from bursa import schemas
from bursa.operators import market

JKT = dt.timezone(dt.timedelta(hours=7))
LANDED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _bars(spark, rows):
    """Rows of (ticker, day, close, volume, split)."""
    full = [(t, dt.datetime(*d, tzinfo=JKT), c, c, c, c, v, 0.0, s, LANDED) for t, d, c, v, s in rows]
    return spark.createDataFrame(full, schemas.PRICE_BARS)


def test_prices_follow_later_splits_only(spark):
    nan = float("nan")
    bars = _bars(
        spark,
        [
            ("a.jk", (2024, 1, 1), 120.0, 10, 0.0),
            ("A.JK", (2024, 1, 2), 60.0, 20, 2.0),
            ("A.JK", (2024, 1, 3), nan, None, None),
            ("A.JK", (2024, 1, 4), 20.0, 60, 3.0),
            ("A.JK", (2024, 1, 5), None, 60, nan),
            ("A.JK", (2024, 1, 6), 21.0, 60, -1.0),
            ("B.JK", (2024, 1, 1), 7.0, 1, 0.0),
        ],
    )
    rows = {(r.ticker, r.Date.day): (r.Close, r.Volume, r.factor) for r in market.split_adjusted(bars).collect()}
    at = lambda ticker, day: rows[(ticker, dt.datetime(2024, 1, day, tzinfo=JKT).astimezone(dt.timezone.utc).day)]
    assert at("A.JK", 1) == (20.0, 60.0, 6.0) and at("A.JK", 2) == (20.0, 60.0, 3.0) and at("A.JK", 4) == (20.0, 60.0, 1.0)
    close, volume, factor = at("A.JK", 3)
    assert np.isnan(close) and volume is None and factor == 3.0
    assert at("A.JK", 5) == (None, 60.0, 1.0) and at("B.JK", 1) == (7.0, 1.0, 1.0)


def test_yearly_risk_equals_numpy_and_ignores_splits(spark):
    rng = np.random.default_rng(1)
    days = [dt.date(2022, 11, 1) + dt.timedelta(days=i) for i in range(150)]
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.03, len(days))))
    split_at = 80
    rows = [("A.JK", (d.year, d.month, d.day), float(c * (4 if i < split_at else 1)), 1, 4.0 if i == split_at else 0.0) for i, (d, c) in enumerate(zip(days, closes))]
    found = {r.year: r for r in market.yearly_risk(_bars(spark, rows)).collect()}
    steps, years = closes[1:] / closes[:-1], np.array([d.year for d in days])
    for year in (2022, 2023):
        own = closes[years == year]
        assert found[year].days == len(own) and found[year].last_close == pytest.approx(own[-1])
        assert found[year].trough == pytest.approx((own / np.maximum.accumulate(own)).min())
        assert found[year].volatility == pytest.approx(np.std(steps[years[1:] == year], ddof=1))
    assert found[2022].growth is None
    assert found[2023].growth == pytest.approx(closes[-1] / closes[years == 2022][-1])


def test_one_close_has_neither_growth_nor_volatility(spark):
    (row,) = market.yearly_risk(_bars(spark, [("A.JK", (2024, 1, 2), 5.0, 1, 0.0)])).collect()
    assert tuple(row) == ("A.JK", 2024, 1, 5.0, None, None, 1.0)


def test_gaps_pass_over_holidays(spark):
    """3 and 6 January are no trading days; B has no bar on the 2nd, 4th and
    5th, nor on the 8th, and A none missing."""
    rows = [("A.JK", (2024, 1, d), 1.0, 1, 0.0) for d in (1, 2, 4, 5, 7, 8, 9)]
    rows += [("b.jk", (2024, 1, d), float("nan"), None, 0.0) for d in (1, 7, 9, 9)]
    found = sorted(map(tuple, market.missing_runs(_bars(spark, rows)).collect()))
    day = lambda d: dt.date(2024, 1, d)
    assert found == [("B.JK", day(2), day(5), 3), ("B.JK", day(8), day(8), 1)]


def test_new_listings_and_splits_leave_the_index(spark):
    rows = [("A.JK", (2024, 1, 1), 100.0, 1, 0.0), ("A.JK", (2024, 1, 2), 110.0, 1, 0.0), ("A.JK", (2024, 1, 4), 55.0, 1, 2.0)]
    rows += [("B.JK", (2024, 1, 2), 9.0, 1, 0.0), ("B.JK", (2024, 1, 4), 4.5, 1, 0.0)]
    found = [(r.day.day, r.tickers, r.rising, r.falling, r.change, r.level) for r in market.market_index(_bars(spark, rows)).orderBy("day").collect()]
    assert found == [(2, 1, 1, 0, pytest.approx(1.1), pytest.approx(110)), (4, 2, 0, 1, pytest.approx(0.75), pytest.approx(82.5))]


def test_closes_around_equal_a_direct_search(spark):
    rng = np.random.default_rng(2)
    start = dt.date(2024, 1, 1)
    rows, known = [], {}
    for ticker in ("A.JK", "B.JK", "C.JK"):
        for i in sorted(rng.choice(60, 15, replace=False).tolist()):
            day, close = start + dt.timedelta(days=i), [None, float("nan"), 0.0, 5.0, 8.0][int(rng.integers(5))]
            rows.append((ticker, (day.year, day.month, day.day), close, 1, 0.0))
            if close is not None and close == close:
                known.setdefault(ticker, {})[day] = close
    events = [(n, t, start + dt.timedelta(days=int(d))) for n, (t, d) in enumerate((t, d) for t in ("A.JK", "B.JK", "D.JK") for d in rng.integers(0, 60, 40))]
    got = market.closes_around(spark.createDataFrame(events, "n int, ticker string, day date"), _bars(spark, rows)).collect()
    assert len(got) == len(events)
    for r in got:
        closes = known.get(r.ticker, {})
        before, after = max((d for d in closes if d < r.day), default=None), min((d for d in closes if d > r.day), default=None)
        assert (r.day_before, r.close_before, r.day_after, r.close_after) == (before, closes.get(before), after, closes.get(after))
        want = closes[after] / closes[before] if before and after and closes[before] else None
        assert r.ratio == want


def test_closes_around_reads_no_series_again_for_each_day(spark):
    events = spark.createDataFrame([(1, "A.JK", dt.date(2024, 1, 2))], "n int, ticker string, day date")
    plan = market.closes_around(events, _bars(spark, [("A.JK", (2024, 1, 1), 5.0, 1, 0.0)]))._jdf.queryExecution().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
