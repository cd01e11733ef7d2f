"""Distributed statistics that profile the enriched filings.

Everything here is an aggregation whose result is bounded by the number of
columns, labels, bins or grid points - never by the number of filings.
Where a second pass needs first-pass numbers (histogram ranges), those few
scalars are read back and passed as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.operators.quantiles import exact_quantiles

RATIO_COLUMNS = (
    "ProfitMargin",
    "OperatingCashFlowRatio",
    "FinancingDependenceRatio",
    "InvestingToOperatingRatio",
    "OperatingExpenseRatio",
    "CashToAssetRatio",
    "NetCommission",
)
CORRELATION_COLUMNS = RATIO_COLUMNS[:5]
PAIR_COLUMNS = ("ProfitMargin", "OperatingCashFlowRatio", "CashToAssetRatio")
LABEL = "IsProfitable"


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as
    typed rows (column, count, mean, stddev, min, max).  Text columns get
    only a count.  One aggregation pass for all columns."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__count"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                F.avg(x).alias(f"{c}__mean"),
                F.stddev_samp(x).alias(f"{c}__stddev"),
                F.min(x).alias(f"{c}__min"),
                F.max(x).alias(f"{c}__max"),
            ]
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    rows = []
    for c in columns:
        stats = [F.col(f"`{c}__{s}`") if c in numeric else null for s in ("mean", "stddev", "min", "max")]
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"`{c}__count`").cast("bigint").alias("count"),
                *[s.alias(n) for s, n in zip(stats, ("mean", "stddev", "min", "max"))],
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def count_by(df: DataFrame, col: str = LABEL) -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair (x, y, r) over the rows where
    both are present.  Each unordered pair is computed once in a single pass
    and mirrored; r is NULL with fewer than two rows or a constant column, and
    the diagonal is exactly 1 wherever it is defined."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.covar_samp(a, b).alias(f"cov{k}"),
            F.stddev_samp(F.when(both, F.col(a))).alias(f"sa{k}"),
            F.stddev_samp(F.when(both, F.col(b))).alias(f"sb{k}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"cov{k}"), F.col(f"sa{k}") * F.col(f"sb{k}"))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """``bins`` equal-width bins of the finite values of ``value`` between their
    minimum and maximum (widened by 0.5 each way when they are equal).  The
    last bin is closed; empty bins are kept; no usable value gives no rows."""
    spark = df.sparkSession
    vals = df.select(value.alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(math.inf))
    )
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return grid.join(counts, "bin", "left").select(
        "bin",
        lower.alias("lower"),
        (lower + F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def log_margin_histogram(enriched: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of ln(1 + ProfitMargin) over margins above -1."""
    m = F.col("ProfitMargin")
    return histogram(enriched.where(m > -1), F.log(m + F.lit(1.0)), bins)


def ratio_density(
    df: DataFrame, columns: Sequence[str] = PAIR_COLUMNS, hue: str = LABEL, grid: int = 200
) -> DataFrame:
    """Gaussian kernel density of each column per label on a ``grid``-point
    line from min - 3h to max + 3h, with Scott's bandwidth h = s * n^(-1/5)
    and each curve scaled by its label's share of the column's values.

    Group statistics are one small aggregate (columns x labels rows) joined
    back by key; each value then contributes to every grid point and the
    contributions are summed straight away, so the fan-out never leaves the
    aggregation's map side."""
    long = df.select(
        F.col(hue).alias("label"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])),
    ).where(F.col("x").isNotNull())
    stats = long.groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    totals = long.groupBy("column").agg(F.count(F.lit(1)).alias("total"))
    stats = stats.join(totals, "column").where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("start", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") + 3 * F.col("h") - F.col("start")) / F.lit(grid - 1)
    )
    keyed = long.join(F.broadcast(stats.select("column", "label", "total", "h", "start", "step")), ["column", "label"])
    idx = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("idx")
    fanned = keyed.select("column", "label", "total", "h", "start", "step", "x", idx)
    t = F.col("start") + F.col("idx") * F.col("step")
    z = (t - F.col("x")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    summed = fanned.groupBy("column", "label", "idx", "total", "h", "start", "step").agg(F.sum(kernel).alias("ksum"))
    return summed.select(
        "column",
        "label",
        F.col("idx").cast("int").alias("idx"),
        (F.col("start") + F.col("idx") * F.col("step")).alias("x"),
        (F.col("ksum") / (F.col("total") * F.col("h"))).alias("density"),
    )


def box_stats(df: DataFrame, value: str = "ProfitMargin", group: str = LABEL) -> DataFrame:
    """Per group: n, exact quartiles, Tukey whiskers (the extreme values within
    1.5 IQR of the quartiles) and the number of values beyond them."""
    qs = exact_quantiles(df, group, value, [0.25, 0.5, 0.75])
    wide = qs.groupBy(group, "n").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = wide.select(
        group, (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_f"), (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_f")
    )
    v = F.col(value)
    tails = (
        df.where(v.isNotNull())
        .join(F.broadcast(fences), group)
        .groupBy(group)
        .agg(
            F.min(F.when(v >= F.col("lo_f"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("hi_f"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("lo_f")) | (v > F.col("hi_f"))).alias("outliers"),
        )
    )
    return wide.join(tails, group).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def approx_quantiles(
    df: DataFrame,
    value: str = "ProfitMargin",
    group: str = LABEL,
    probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (rank error about
    1/``accuracy``); every value returned is one of the group's values."""
    q = F.percentile_approx(value, list(probs), accuracy).alias("q")
    per = df.where(F.col(value).isNotNull()).groupBy(group).agg(q)
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return per.select(group, F.inline(F.arrays_zip(p_arr.alias("p"), F.col("q").alias("value"))))


def scatter(df: DataFrame, x: str = "ProfitMargin", y: str = "OperatingCashFlowRatio") -> DataFrame:
    return df.select(x, y)


def pairs(df: DataFrame, columns: Sequence[str] = PAIR_COLUMNS, hue: str = LABEL) -> DataFrame:
    """Every ordered pair of two different columns, per row: x_name, y_name,
    x, y and the label."""
    structs = [
        F.struct(F.lit(a).alias("x_name"), F.lit(b).alias("y_name"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a in columns
        for b in columns
        if a != b
    ]
    return df.select(hue, F.inline(F.array(*structs))).select("x_name", "y_name", "x", "y", hue)
