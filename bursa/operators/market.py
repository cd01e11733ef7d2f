"""Price history across splits, gaps and news.

Everything that runs along a series works on closes per ticker and exchange day.
There are at most as many of them as the calendar has days, however many bars a
ticker has, so a hot ticker's window stays small; bars themselves are only
aggregated map-side or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursa.functions.calendar import MARKET_TZ, local_day
from bursa.operators.prices import close_by_period, dated_bars, latest_landing

#: Steps within this distance of 1 count as no change.
FLAT = 1e-9


def _is_positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < float("inf"))


def split_adjusted(bars: DataFrame) -> DataFrame:
    """The latest landing of every bar on the basis of the ticker's newest
    shares: prices divided and volumes multiplied by ``factor``, the product of
    the splits after the bar.  Only bars with a split are gathered per ticker."""
    kept = latest_landing(bars)
    splits = kept.where(_is_positive(F.col("Stock_Splits"))).groupBy("ticker").agg(
        F.collect_list(F.struct("Date", F.col("Stock_Splits").alias("ratio"))).alias("splits")
    )
    later = F.filter("splits", lambda s: s["Date"] > F.col("Date"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    adjusted = kept.join(splits, "ticker", "left").withColumn("factor", factor)
    prices = [(F.col(c) / F.col("factor")).alias(c) for c in ("Open", "High", "Low", "Close")]
    return adjusted.select("ticker", "Date", *prices, (F.col("Volume") * F.col("factor")).alias("Volume"), "factor")


def adjusted_closes(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per ticker and exchange day the day's last positive split-adjusted
    ``close``, and the ``step`` to it from the close before (null for the
    first)."""
    usable = split_adjusted(bars).where(_is_positive(F.col("Close")))
    closes = usable.groupBy("ticker", local_day("Date", tz).alias("day")).agg(F.max_by("Close", "Date").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    return closes.withColumn("step", F.col("close") / before)


def yearly_risk(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per ticker and year: days with a close, the last close, its growth over
    the last close of an earlier year, the sample deviation of the daily steps
    and the deepest fall below the year's highest close so far."""
    closes = adjusted_closes(bars, tz).withColumn("year", F.year("day"))
    highest = F.max("close").over(Window.partitionBy("ticker", "year").orderBy("day"))
    years = closes.withColumn("fall", F.col("close") / highest).groupBy("ticker", "year").agg(
        F.count("*").alias("days"),
        F.max_by("close", "day").alias("last_close"),
        F.when(F.count("step") > 1, F.stddev_samp("step")).alias("volatility"),
        F.min("fall").alias("trough"),
    )
    earlier = F.lag("last_close").over(Window.partitionBy("ticker").orderBy("year"))
    return years.select("ticker", "year", "days", "last_close", (F.col("last_close") / earlier).alias("growth"), "volatility", "trough")


def market_index(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per day: the tickers with a step, how many rose and fell, the mean step
    and the ``level`` of an index that starts at 100.  A row a day is left when
    the days are chained."""
    step = F.col("step")
    days = adjusted_closes(bars, tz).where(step.isNotNull()).groupBy("day").agg(
        F.count("*").alias("tickers"),
        F.count_if(step > 1 + FLAT).alias("rising"),
        F.count_if(step < 1 - FLAT).alias("falling"),
        F.avg(step).alias("change"),
    )
    growth = F.exp(F.sum(F.log("change")).over(Window.orderBy("day")))
    return days.select("day", "tickers", "rising", "falling", "change", (100 * growth).alias("level"))


def missing_runs(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Runs of trading days without a bar between a ticker's first and last bar.
    A trading day is one on which any ticker has a bar.  Trading days are
    numbered, so a gap is a jump in the numbers of a ticker's days."""
    present = dated_bars(bars, tz).select("ticker", "day").distinct()
    calendar = present.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("number"))
    jumps = present.join(calendar, "day").select("ticker", "number", before.alias("before")).where("number > before + 1")
    first = calendar.select(F.col("number").alias("first"), F.col("day").alias("gap_start"))
    last = calendar.select(F.col("number").alias("last"), F.col("day").alias("gap_end"))
    gaps = jumps.select("ticker", (F.col("before") + 1).alias("first"), (F.col("number") - 1).alias("last"))
    missing = (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days")
    return gaps.join(first, "first").join(last, "last").select("ticker", "gap_start", "gap_end", missing)


def closes_around(events: DataFrame, bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """``events`` (with ``ticker`` and ``day``) beside the ticker's mean close on
    the last day before and the first day after that has one, and their
    ``ratio``.  Only distinct days of events are looked up, so neither a busy
    ticker nor a busy day meets all bars.  Both windows grow from one end of a
    ticker's days, so each day is read once for either."""
    closes = close_by_period(bars, "daily", tz).where(F.col("avg_close").isNotNull() & ~F.isnan("avg_close"))
    closes = closes.select("ticker", F.col("period").alias("day"), F.struct(F.col("period").alias("day"), F.col("avg_close").alias("close")).alias("known"))
    asked = events.select("ticker", "day").distinct()
    line = closes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    earlier, later = (Window.partitionBy("ticker").orderBy(o).rangeBetween(Window.unboundedPreceding, -1) for o in (F.unix_date("day"), -F.unix_date("day")))
    found = line.select(
        "ticker",
        "day",
        "asked",
        F.last("known", ignorenulls=True).over(earlier).alias("before"),
        F.last("known", ignorenulls=True).over(later).alias("after"),
    )
    around = found.where("asked").select(
        "ticker",
        "day",
        F.col("before.day").alias("day_before"),
        F.col("before.close").alias("close_before"),
        F.col("after.day").alias("day_after"),
        F.col("after.close").alias("close_after"),
    )
    return events.join(around, ["ticker", "day"], "left").withColumn("ratio", F.try_divide("close_after", "close_before"))
