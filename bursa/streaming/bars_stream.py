"""Daily mean OHLCV maintained from a stream of landing bars.

Two checkpointed queries read the same landed files: one appends late bars
(landed more than seven days after their bar time) to a side table, the
other keeps a stateful streaming aggregation of the on-time bars per
(ticker, exchange day).  In update mode each micro-batch emits the days it
changed; they are written under their batch id, replacing any earlier
attempt of the same batch, so a replay after a restart never double-counts.
The current table is, per day, the row of the latest batch that touched it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bursa import schemas
from bursa.functions.calendar import MARKET_TZ, local_day
from bursa.functions.keys import ticker_key
from bursa.sources.tables import read
from bursa.sources.workspace import run_dir
from bursa.streaming.sources import stream_files

LATE_AFTER = dt.timedelta(days=7)


def is_late(late_after: dt.timedelta = LATE_AFTER):
    """True when a bar landed more than ``late_after`` after its bar time."""
    return (F.unix_micros("ingested_at") - F.unix_micros("Date")) > F.lit(int(late_after.total_seconds() * 1_000_000))


def _daily_means(bars: DataFrame, tz: str) -> DataFrame:
    keyed = bars.select(ticker_key("ticker").alias("ticker"), local_day("Date", tz).alias("Date"), *schemas.PRICE_COLUMNS)
    return keyed.groupBy("ticker", "Date").agg(
        *[F.avg(F.col(src).cast("double")).alias(avg) for avg, src in schemas.AVG_SOURCES.items()],
        F.count(F.lit(1)).alias("bars"),
    )


def start_bars_stream(
    spark: SparkSession,
    folder: str,
    out: str,
    glob: str = "*",
    late_after: dt.timedelta = LATE_AFTER,
    tz: str = MARKET_TZ,
    once: bool = True,
) -> list[StreamingQuery]:
    """Start the side-table query and the rollup query; returns both."""
    dated = stream_files(spark, folder, schemas.PRICE_BARS, glob).where(F.col("Date").isNotNull())
    late_writer = (
        dated.where(is_late(late_after))
        .writeStream.format("parquet")
        .option("path", f"{out}/late_bars")
        .option("checkpointLocation", f"{out}/checkpoints/late")
        .outputMode("append")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out}/daily_updates")
        )

    rollup_writer = (
        _daily_means(dated.where(~is_late(late_after)), tz)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoints/rollup")
        .foreachBatch(write_updates)
    )
    writers = [late_writer, rollup_writer]
    return [(w.trigger(availableNow=True) if once else w).start() for w in writers]


def current_daily(spark: SparkSession, out: str) -> DataFrame:
    """The maintained daily rollup: per (ticker, Date) the latest update."""
    fields = [T.StructField("ticker", T.StringType()), T.StructField("Date", T.DateType())]
    fields += [T.StructField(c, T.DoubleType()) for c in schemas.AVG_COLUMNS]
    fields += [T.StructField("bars", T.LongType()), T.StructField("batch_id", T.LongType())]
    updates = read(spark, f"{out}/daily_updates", T.StructType(fields))
    value = F.struct(*schemas.AVG_COLUMNS, "bars")
    latest = updates.groupBy("ticker", "Date").agg(F.max_by(value, "batch_id").alias("v"))
    return latest.select("ticker", "Date", *[F.col(f"v.{c}").alias(c) for c in (*schemas.AVG_COLUMNS, "bars")])


def run_bars_stream_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed bars until all have arrived; returns the maintained
    daily rollup of the on-time bars."""
    out = run_dir(spark, "bars_stream")
    for q in start_bars_stream(spark, tables_dir, out, "price_bars.parquet"):
        q.awaitTermination()
    return current_daily(spark, out)
