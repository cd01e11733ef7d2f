"""Exact quantiles by counting, without sorting or gathering a group.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer.  Here the values at the wanted ranks are closed in on instead: approximate
quantiles cut the value line into ranges, exact counts say which range holds each
rank, and the ranges found are cut again until each is a single value.  A cut
value is a range of its own, so every pass removes one at least, and common values
are found at once.  Each pass divides the rows left by about ``buckets``: five of
them suffice for 10^11 values.  What comes to the driver are counts per group and
range, whatever the number of rows.

Quantiles interpolate linearly between the order statistics at
``floor(p * (n - 1))`` and ``ceil(p * (n - 1))``.  NaN counts as the largest value.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = sys.float_info.max
#: A group, and the edges of a range of its values (the upper one is outside).
Range = tuple[Any, float, float]


def _counts(values: DataFrame, group: str, value: str, ranges: set[Range], buckets: int) -> dict[Any, list[tuple[float, float, int]]]:
    """The rows of ``ranges``, cut and counted: edges and count per group."""
    inside = [F.col(group).eqNullSafe(F.lit(g)) & (F.col(value) >= low) & (F.col(value) < high) for g, low, high in ranges]
    rows = values.where(reduce(Column.__or__, inside))
    sketch = F.percentile_approx(value, [i / buckets for i in range(buckets + 1)], 10 * buckets)
    cuts = {x for row in rows.groupBy(group).agg(sketch.alias("cuts")).collect() for x in row["cuts"]}
    cuts |= {edge for _, low, high in ranges for edge in (low, high)}
    edges = sorted({-math.inf, math.inf} | cuts | {math.nextafter(x, math.inf) for x in cuts if math.isfinite(x)})
    cut = Bucketizer(splits=edges, inputCol=value, outputCol="range_").transform(rows)
    found: dict[Any, list[tuple[float, float, int]]] = {}
    for g, at, count in sorted(cut.groupBy(group, "range_").count().collect(), key=lambda row: row["range_"]):
        found.setdefault(g, []).append((edges[int(at)], edges[int(at) + 1], count))
    return found


def _at_ranks(values: DataFrame, group: str, value: str, ranks: dict[Any, set[int]], buckets: int) -> dict[tuple[Any, int], float]:
    """The value at each of the wanted ranks (from 0) of each group."""
    found: dict[tuple[Any, int], float] = {}
    open_ = {(g, rank): ((g, -math.inf, math.inf), 0) for g, wanted in ranks.items() for rank in wanted}
    while open_:
        counts = _counts(values, group, value, {within for within, _ in open_.values()}, buckets)
        for (g, rank), ((_, low, high), before) in list(open_.items()):
            for start, end, count in counts[g]:
                if low <= start and end <= high:
                    if rank < before + count:
                        break
                    before += count
            if end == math.nextafter(start, math.inf):
                found[g, rank] = start
                del open_[g, rank]
            else:
                open_[g, rank] = (g, start, end), before
    return found


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], buckets: int = 200) -> DataFrame:
    """Rows (group, p, n, value) with the exact interpolated quantile of the
    non-null values of each group.  ``df`` is read several times."""
    held = df.select(group, F.col(value).cast("double").alias(value)).where(F.col(value).isNotNull())
    # Edges are finite, and -0.0 is 0.0.
    finite = F.when(F.col(value) == 0, 0.0).otherwise(F.greatest(F.least(F.col(value), F.lit(LARGEST)), F.lit(-LARGEST)))
    numbers = held.where(~F.isnan(value)).withColumn(value, finite)
    sizes = {row[0]: (row["n"], row["numbers"]) for row in held.groupBy(group).agg(F.count("*").alias("n"), F.count_if(~F.isnan(value)).alias("numbers")).collect()}
    places = {(g, p): (p * (n - 1), count) for g, (n, count) in sizes.items() for p in map(float, probs)}
    ranks: dict[Any, set[int]] = {}
    for (g, _), (place, count) in places.items():
        ranks.setdefault(g, set()).update(rank for rank in (math.floor(place), math.ceil(place)) if rank < count)
    found = _at_ranks(numbers, group, value, {g: wanted for g, wanted in ranks.items() if wanted}, buckets)

    def at(g: Any, rank: int) -> float:
        x = found.get((g, rank), math.nan)
        return math.copysign(math.inf, x) if abs(x) == LARGEST else x

    rows = []
    for (g, p), (place, _) in places.items():
        low, high = at(g, math.floor(place)), at(g, math.ceil(place))
        rows.append((g, p, sizes[g][0], low if low == high else low + (high - low) * (place - math.floor(place))))
    schema = T.StructType([df.schema[group], T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField("value", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)
