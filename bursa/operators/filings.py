"""XBRL filings: selection, cleaning and the derived indicators.

The whole enrichment is one narrow projection - filter, parse, zero-fill and
nine indicators - so it runs in a single code-generated stage with no
shuffle, however many filings there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.functions.numbers import is_decimal, parse_amount
from bursa.functions.ratios import EPS, indicator_columns
from bursa.functions.text import is_whole_json_object
from bursa.schemas import ENRICHED_COLUMNS, FILINGS, IDENTIFIERS, MEASURES


def any_measure_present(measures: Sequence[str] = MEASURES) -> Column:
    """True when at least one measure is present (any text, junk included)."""
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.col(m).isNotNull()
    return cond


def filter_any_measure(filings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep filings that carry at least one measure."""
    return filings.where(any_measure_present(measures))


def clean_measures(filings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Identifiers and measures as doubles: text that is not a decimal number,
    NULL and NaN become 0; infinities stay."""
    cleaned = {m: F.nanvl(F.coalesce(parse_amount(F.col(m)), F.lit(0.0)), F.lit(0.0)) for m in measures}
    return filings.withColumns(cleaned)


def enrich(filings: DataFrame, eps: float = EPS, keep: Sequence[str] = ()) -> DataFrame:
    """The 35 enriched columns of every filing that carries a measure: the
    identifiers, the 24 cleaned measures and the nine indicators.  ``keep``
    names extra source columns to carry along (after the 35)."""
    cleaned = clean_measures(filter_any_measure(filings))
    with_ratios = cleaned.withColumns(indicator_columns(eps))
    return with_ratios.select(*ENRICHED_COLUMNS, *keep)


def measure_rejects(filings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per present measure whose text is not a number - the values the
    cleaning silently turns into 0."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw")) for m in measures])
    long = filings.select("_id", "EntityCode", F.inline(pairs))
    return long.where(F.col("raw").isNotNull() & ~is_decimal(F.col("raw")))


FILING_ORDER = ("loaded_at", "_id")


def latest_filings(filings: DataFrame) -> DataFrame:
    """One filing per (EntityCode, CurrentPeriodEndDate): the latest loaded,
    ties broken by the greatest _id.  Filings without an issuer code are left
    out.  The maximum of a struct led by the order keys is associative, so
    batches merge in any order, and it is combined map-side."""
    rest = [c for c in FILINGS.fieldNames() if c not in FILING_ORDER + ("EntityCode", "CurrentPeriodEndDate")]
    best = F.max(F.struct(*FILING_ORDER, *rest)).alias("best")
    grouped = filings.where(F.col("EntityCode").isNotNull()).groupBy("EntityCode", "CurrentPeriodEndDate").agg(best)
    return grouped.select(
        *[
            F.col(c) if c in ("EntityCode", "CurrentPeriodEndDate") else F.col(f"best.{c}").alias(c)
            for c in FILINGS.fieldNames()
        ]
    )


def ratio_report(enriched: DataFrame) -> DataFrame:
    """Issuer name, profit label and the main ratios, in report order."""
    return enriched.select(
        "EntityName",
        "IsProfitable",
        "ProfitMargin",
        "OperatingCashFlowRatio",
        "FinancingDependenceRatio",
        "InvestingToOperatingRatio",
        "OperatingExpenseRatio",
        "CashToAssetRatio",
        "NetCommission",
    )


def filter_cash_ratio(enriched: DataFrame, upper: float = 0.05) -> DataFrame:
    """Filings whose cash-to-asset ratio is known, nonzero and below ``upper``
    (negative ratios included)."""
    r = F.col("CashToAssetRatio")
    return enriched.where(r.isNotNull() & (r != 0) & (r < upper))


def any_measure_key(doc_json: Column, measures: Sequence[str] = MEASURES) -> Column:
    """True when the text is one JSON object that names at least one measure,
    even with an explicit null value - the test a typed column cannot make."""
    keys = F.array(*[F.lit(m) for m in measures])
    named = F.coalesce(F.arrays_overlap(F.json_object_keys(doc_json), keys), F.lit(False))
    return named & is_whole_json_object(doc_json)


def filter_raw_documents(docs: DataFrame, json_col: str = "value", measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep raw JSON filing documents (one per row of ``json_col``, as
    ``spark.read.text`` gives them) that name at least one measure."""
    return docs.where(any_measure_key(F.col(json_col), measures))


def enrich_documents(docs: DataFrame, json_col: str, eps: float = EPS, keep: Sequence[str] = ()) -> DataFrame:
    """The 35 enriched columns of every raw JSON filing that names a measure.
    Numbers may be JSON numbers or text; null and absent measures are 0.
    ``keep`` names columns of ``docs`` to carry along (after the 35)."""
    fields = T.StructType([T.StructField(c, T.StringType()) for c in (*IDENTIFIERS, *MEASURES)])
    raw = filter_raw_documents(docs, json_col).select(*keep, F.from_json(json_col, fields).alias("filing")).select(*keep, "filing.*")
    return clean_measures(raw).withColumns(indicator_columns(eps)).select(*ENRICHED_COLUMNS, *keep)
