"""Filings over time: what amendments changed and how ratios move from quarter
to quarter.

Measures are read as numbers before anything is shuffled, so only the few columns
that a job needs travel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursa.functions.numbers import parse_amount
from bursa.functions.ratios import cash_to_asset_ratio, profit_margin
from bursa.operators.filings import FILING_ORDER, any_measure_present, clean_measures
from bursa.schemas import MEASURES

FILING_KEY = ("EntityCode", "CurrentPeriodEndDate")


def restatements(filings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every measure that an amended filing changed against the issuer's
    document before it for the same period.  Values are compared as numbers;
    text that isn't one has no value.  Copies of a document count once."""
    values = F.array(*[parse_amount(F.col(m)) for m in measures]).alias("measured")
    documents = filings.where(F.col("EntityCode").isNotNull() & F.col("CurrentPeriodEndDate").isNotNull())
    documents = documents.select(*FILING_KEY, *FILING_ORDER, values).dropDuplicates(["_id"])
    order = Window.partitionBy(*FILING_KEY).orderBy(*FILING_ORDER)
    versions = documents.withColumn("previous", F.lag(F.struct("_id", "measured")).over(order)).where("previous is not null")
    names = F.array(*[F.lit(m) for m in measures])
    pairs = F.arrays_zip(names.alias("measure"), F.col("previous.measured").alias("old_value"), F.col("measured").alias("new_value"))
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return versions.select("_id", *FILING_KEY, F.col("previous._id").alias("previous_id"), F.inline(changed)).select(
        "_id", "measure", *FILING_KEY, "previous_id", "old_value", "new_value"
    )


def _quarter(period: str) -> tuple[Column, Column]:
    """The number of the calendar quarter of a period written YYYY-MM-DD (null
    for other text), and whether it is the quarter's last day."""
    date = F.when(F.col(period).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(F.col(period), "yyyy-MM-dd"))
    is_last = F.quarter(date) != F.quarter(F.date_add(date, 1))
    return F.year(date) * 4 + F.quarter(date), F.coalesce(is_last, F.lit(False))


def quarterly_trend(filings: DataFrame) -> DataFrame:
    """ProfitMargin and CashToAssetRatio of every issuer's current filings and
    their change since the filing that ends with the calendar quarter before.
    Current filings without any measure are left out."""
    ratios = {"ProfitMargin": profit_margin(), "CashToAssetRatio": cash_to_asset_ratio()}
    needed = ("ProfitLossBeforeIncomeTax", "RevenueFromInsurancePremiums", "Cash", "Assets")
    flagged = filings.where(F.col("EntityCode").isNotNull()).withColumn("has_measure", any_measure_present())
    measured = clean_measures(flagged, needed).select(*FILING_KEY, *FILING_ORDER, "has_measure", *[r.alias(name) for name, r in ratios.items()])
    newest = F.max_by(F.struct("has_measure", *ratios), F.struct(*FILING_ORDER)).alias("newest")
    current = measured.groupBy(*FILING_KEY).agg(newest).select(*FILING_KEY, "newest.*").where("has_measure")
    number, is_last = _quarter("CurrentPeriodEndDate")
    current = current.withColumn("quarter", number).withColumn("ends_quarter", is_last)
    # A quarter has one last day, so at most one filing answers for it.
    quarter_before = Window.partitionBy("EntityCode").orderBy("quarter").rangeBetween(-1, -1)
    before = F.max(F.when(F.col("ends_quarter"), F.struct(*ratios))).over(quarter_before)
    current = current.withColumn("before", F.when(F.col("quarter").isNotNull(), before))
    changes = [(F.col(name) - F.col(f"before.{name}")).alias(f"{name}Change") for name in ratios]
    return current.select(*FILING_KEY, *ratios, *changes)
