"""Price bars: history selection, calendar rollups and the packed series.

A rollup is the plain mean of Open, Close, High, Low and Volume over the bars
of one ticker and one exchange-calendar period.  Means skip NULL, propagate
NaN and are NULL when a group has no value.  The three intervals are built
in one pass: bars are combined to (sum, count) states per ticker and day, so a
hot ticker's bars spread over many tasks, and the days, at most one row per day
of the calendar, are then gathered by ticker and added up to months and years.
The number of tasks follows the number of bars, so a task's memory doesn't grow
with the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.functions.calendar import MARKET_TZ, days_between, local_day, months_before, period_start
from bursa.functions.keys import ticker_key
from bursa.schemas import AVG_COLUMNS, AVG_SOURCES, INTERVALS, PERIOD_NAMES, PRICE_BARS

#: Bars that a task of the rollups combines, on average.
TASK_BARS = 200_000
BAR_COLUMNS = tuple(f.name for f in PRICE_BARS.fields)


def normalize_tickers(bars: DataFrame) -> DataFrame:
    """Bars with the ticker in its store form (upper case)."""
    return bars.withColumn("ticker", ticker_key("ticker"))


def dated_bars(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Bars that carry a bar time, keyed by upper-case ticker and exchange day."""
    return (
        bars.where(F.col("Date").isNotNull())
        .withColumn("ticker", ticker_key("ticker"))
        .withColumn("day", local_day("Date", tz))
    )


def select_price_history(
    bars: DataFrame,
    tickers: Iterable[str] | None,
    as_of: dt.date,
    years: int = 5,
    tz: str = MARKET_TZ,
) -> DataFrame:
    """Bars of ``tickers`` (all when None) whose exchange day lies after
    ``as_of`` minus ``years`` years and on or before ``as_of``.  The day window
    is an instant range on ``Date``, so it reaches the Parquet scan."""
    start = months_before(as_of, 12 * years)
    out = normalize_tickers(bars).where(days_between("Date", start, as_of, tz))
    if tickers is not None:
        out = out.where(F.col("ticker").isin([t.upper() for t in tickers]))
    return out.select(*BAR_COLUMNS)


def _mean(col: str) -> Column:
    return F.avg(F.col(col).cast("double"))


def rollup(bars: DataFrame, interval: str, tz: str = MARKET_TZ) -> DataFrame:
    """Mean OHLCV per ticker and period of one interval, straight from the bars.
    The period column is named Date, Month or Year after the interval."""
    name = PERIOD_NAMES[interval]
    keyed = dated_bars(bars, tz).withColumn(name, period_start(F.col("day"), interval))
    return keyed.groupBy("ticker", name).agg(*[_mean(src).alias(avg) for avg, src in AVG_SOURCES.items()])


def daily_rollup(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    return rollup(bars, "daily", tz)


def monthly_rollup(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    return rollup(bars, "monthly", tz)


def yearly_rollup(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    return rollup(bars, "yearly", tz)


def day_partials(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per (ticker, day): number of bars and, per price column, the sum and the
    count of non-null values.  Sums keep NaN, so means built from them do too.
    Partitioned by ticker, into as many tasks as the number of bars asks for."""
    tasks = 1 + bars.count() // TASK_BARS
    spread = dated_bars(bars, tz).select("ticker", "day", *AVG_SOURCES.values()).repartition(tasks, "ticker", "day")
    return _state_aggregate(spread, ["ticker", "day"]).repartition(tasks, "ticker")


def _state_aggregate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("bars")]
    for src in AVG_SOURCES.values():
        aggs.append(F.sum(F.col(src).cast("double")).alias(f"sum_{src}"))
        aggs.append(F.count(src).alias(f"n_{src}"))
    return rows.groupBy(*keys).agg(*aggs)


def rollup_states(bars: DataFrame, intervals: Sequence[str] = INTERVALS, tz: str = MARKET_TZ) -> DataFrame:
    """Mergeable rollup state of every interval: bars are combined to days
    first, and each day is then added to its periods.  Columns: ticker,
    interval, period, bars and per price column ``sum_*`` and ``n_*``.  The
    result is partitioned by ticker."""
    keys = F.array(
        *[F.struct(F.lit(i).alias("interval"), period_start(F.col("day"), i).alias("period")) for i in intervals]
    )
    days = day_partials(bars, tz)
    states = [c for c in days.columns if c not in ("ticker", "day")]
    return merge_partials(days.select("ticker", F.inline(keys), *states), ["ticker", "interval", "period"])


def rollups_from_states(states: DataFrame) -> DataFrame:
    """Long-form rollups (ticker, interval, period, five means) of states."""
    return states.select("ticker", "interval", "period", *means_of_partials(states))


def all_rollups(bars: DataFrame, intervals: Sequence[str] = INTERVALS, tz: str = MARKET_TZ) -> DataFrame:
    """Long-form rollups of every interval in one pass over the bars."""
    return rollups_from_states(rollup_states(bars, intervals, tz))


def pack_series(rollups: DataFrame, saved_at: dt.datetime) -> DataFrame:
    """One series document per (ticker, interval): ``data`` holds the period
    rows in ascending period order.  A series is bounded by the calendar (one
    element per day at most), not by the number of bars."""
    row = F.struct("period", *AVG_COLUMNS)
    return rollups.groupBy("ticker", "interval").agg(
        F.sort_array(F.collect_list(row)).alias("data")
    ).withColumn("saved_at", F.lit(saved_at).cast("timestamp"))


def ticker_load_report(states: DataFrame, requested: DataFrame) -> DataFrame:
    """Per requested ticker (column ``ticker`` of ``requested``): bars read, the
    number of daily, monthly and yearly rows built from them, and 'ok' or
    'empty'.  Built from the rollup states, which hold one row per period."""
    interval = F.col("interval")
    per_ticker = states.groupBy("ticker").agg(
        F.sum(F.when(interval == "daily", F.col("bars"))).alias("bars"),
        F.count_if(interval == "daily").alias("daily_rows"),
        F.count_if(interval == "monthly").alias("monthly_rows"),
        F.count_if(interval == "yearly").alias("yearly_rows"),
    )
    joined = requested.join(per_ticker, "ticker", "left")
    counts = ["bars", "daily_rows", "monthly_rows", "yearly_rows"]
    return joined.select(
        *requested.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    ).withColumn("status", F.when(F.col("bars") > 0, F.lit("ok")).otherwise(F.lit("empty")))


def ingest_bars(bars: DataFrame, tz: str = MARKET_TZ) -> tuple[DataFrame, DataFrame]:
    """Typed bar table and quarantine.  Rows without a bar time go unchanged to
    the quarantine; every other row is kept, repeats and odd prices included."""
    typed = bars.where(F.col("Date").isNotNull()).select(
        ticker_key("ticker").alias("ticker"),
        F.col("Date").alias("bar_time"),
        local_day("Date", tz).alias("trade_date"),
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        "Dividends",
        F.col("Stock_Splits").alias("stock_splits"),
        "ingested_at",
    )
    quarantine = bars.where(F.col("Date").isNull())
    return typed, quarantine


# Order in which the latest landing of a bar wins: later ingested_at, then the
# greatest prices (NULL lowest, NaN highest, as Spark orders doubles).
LANDING_ORDER = ("ingested_at", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")


def latest_landing(bars: DataFrame) -> DataFrame:
    """One bar per (upper-case ticker, Date): the latest landing.  Bars without
    a Date are left out.  Taking the maximum of a struct led by the order keys
    is associative, so merging batches in any order gives the same table, and
    it aggregates map-side."""
    keyed = normalize_tickers(bars).where(F.col("Date").isNotNull())
    best = F.max(F.struct(*LANDING_ORDER)).alias("best")
    return keyed.groupBy("ticker", "Date").agg(best).select(
        "ticker", "Date", *[F.col(f"best.{c}").alias(c) for c in LANDING_ORDER]
    ).select(*BAR_COLUMNS)


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def preview_bars(bars: DataFrame, n: int = 20) -> DataFrame:
    keyed = normalize_tickers(bars)
    order = [F.col(c).asc_nulls_first() for c in ("ticker", "Date") + LANDING_ORDER]
    return preview(keyed, order, n).select(*BAR_COLUMNS)


def close_by_period(bars: DataFrame, interval: str, tz: str = MARKET_TZ) -> DataFrame:
    """Mean non-null Close per (ticker, period start) - the price side of the
    joins with filings and news."""
    keyed = dated_bars(bars, tz).withColumn("period", period_start(F.col("day"), interval))
    return keyed.groupBy("ticker", "period").agg(F.avg("Close").alias("avg_close"))


def distinct_tickers_per_year(bars: DataFrame, rsd: float = 0.01, tz: str = MARKET_TZ) -> DataFrame:
    """Approximate number of distinct tickers with a bar in each exchange year
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    keyed = dated_bars(bars, tz)
    return keyed.groupBy(F.year("day").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd).cast("bigint").alias("tickers")
    )


def period_partials(bars: DataFrame, interval: str, tz: str = MARKET_TZ) -> DataFrame:
    """Per (ticker, period): bar count and, per price column, the sum and the
    count of non-null values - the mergeable state of a rollup."""
    keyed = dated_bars(bars, tz).withColumn("period", period_start(F.col("day"), interval))
    return _state_aggregate(keyed, ["ticker", "period"])


def merge_partials(partials: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """Combine rollup states of the same keys (sums and counts add up; a
    ``flag`` is true if any combined state has it)."""
    aggs = [F.sum("bars").alias("bars")]
    for src in AVG_SOURCES.values():
        aggs.append(F.sum(f"sum_{src}").alias(f"sum_{src}"))
        aggs.append(F.sum(f"n_{src}").alias(f"n_{src}"))
    aggs += [F.max(f).alias(f) for f in flags]
    return partials.groupBy(*keys).agg(*aggs)


def means_of_partials(partials: DataFrame) -> list[Column]:
    """The five means of a rollup state (NULL without values)."""
    return [
        F.when(F.col(f"n_{src}") > 0, F.col(f"sum_{src}") / F.col(f"n_{src}")).alias(avg)
        for avg, src in AVG_SOURCES.items()
    ]
