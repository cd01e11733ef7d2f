"""Month-end closes beside the filings known by then, and portfolios picked
from them.

Only what was loaded before a month's end stands beside its close, so nothing
built on these rows looks ahead.  Bars and filings are reduced to one row per
ticker and month before they meet; a ticker's window holds as many rows as the
calendar has months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursa.functions.calendar import MARKET_TZ, local_day
from bursa.operators.filings import enrich
from bursa.operators.market import adjusted_closes

FIGURES = ("ProfitMargin", "CashToAssetRatio", "IsProfitable")


def monthly_closes(bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per ticker and month the last split-adjusted ``close``, and the
    ``growth`` to that of the next calendar month (null if it has none)."""
    closes = adjusted_closes(bars, tz).groupBy("ticker", F.trunc("day", "month").alias("month")).agg(F.max_by("close", "day").alias("close"))
    following = F.lead(F.struct("month", "close")).over(Window.partitionBy("ticker").orderBy("month"))
    growth = F.when(F.col("next.month") == F.add_months("month", 1), F.col("next.close") / F.col("close"))
    return closes.withColumn("next", following).select("ticker", "month", "close", growth.alias("growth"))


def point_in_time(bars: DataFrame, filings: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """``monthly_closes`` with the issuer's newest filing loaded by the month's
    end: that of the latest period, in its latest version.  A late amendment of
    an old period doesn't hide a newer one."""
    order = ("CurrentPeriodEndDate", "loaded_at", "_id")
    measured = enrich(filings.where("loaded_at is not null and EntityCode is not null"), keep=order)
    known = measured.groupBy(
        F.concat("EntityCode", F.lit(".JK")).alias("ticker"), F.trunc(local_day("loaded_at", tz), "month").alias("month")
    ).agg(F.max(F.struct(*order, *FIGURES)).alias("filing"))
    line = monthly_closes(bars, tz).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("ticker").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    panel = line.withColumn("newest", F.max("filing").over(so_far)).where("close is not null")
    columns = ("_id", "CurrentPeriodEndDate", *FIGURES)
    return panel.select("ticker", "month", "close", "growth", *[F.col(f"newest.{c}").alias(c) for c in columns])


def label_portfolios(panel: DataFrame) -> DataFrame:
    """One portfolio per month and profit label with equal money in every
    ticker: the number of ``tickers``, their mean ``growth`` until the next
    month's end and the ``value`` of 1 that followed the label since its first
    portfolio."""
    held = panel.where("growth is not null and IsProfitable is not null")
    months = held.groupBy("month", "IsProfitable").agg(F.count("*").alias("tickers"), F.avg("growth").alias("growth"))
    value = F.exp(F.sum(F.log("growth")).over(Window.partitionBy("IsProfitable").orderBy("month")))
    return months.withColumn("value", value)
