"""Jobs over price bars and the series store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.functions.calendar import local_day
from bursa.functions.keys import ticker_key
from bursa.operators import prices, series
from bursa.sources import compaction, sinks
from bursa.sources.tables import read, read_folders, read_table
from bursa.sources.workspace import path_exists, run_dir

AS_OF = dt.date(2024, 12, 30)
SAVED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HOT_TICKERS = ("QBNK.JK", "XTLM.JK", "ZKON.JK")
LATE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
STORE_KEYS = ("interval", "ticker")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of the series store as landed (latest series per key)."""
    return series.store_rows(read_table(spark, tables_dir, "stored_series"))


def run_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OHLCV per ticker and exchange day over all bars."""
    return prices.daily_rollup(_bars(spark, tables_dir))


def run_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OHLCV per ticker and exchange month over all bars."""
    return prices.monthly_rollup(_bars(spark, tables_dir))


def run_yearly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OHLCV per ticker and exchange year, straight from the bars."""
    return prices.yearly_rollup(_bars(spark, tables_dir))


def run_select_price_history(
    spark: SparkSession, tables_dir: str, tickers=HOT_TICKERS, as_of: dt.date = AS_OF
) -> DataFrame:
    """Bars of a few tickers over the five years up to ``as_of``."""
    return prices.select_price_history(_bars(spark, tables_dir), tickers, as_of)


def run_pack_series(spark: SparkSession, tables_dir: str, saved_at: dt.datetime = SAVED_AT) -> DataFrame:
    """Series documents of every ticker and interval over all bars."""
    return prices.pack_series(prices.all_rollups(_bars(spark, tables_dir)), saved_at)


def seed_store(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Write the landed series documents as the flat store partitioned by
    interval and ticker."""
    series_saved = read_table(spark, tables_dir, "stored_series").count()
    sinks.write_folders(_store(spark, tables_dir), store_dir, STORE_KEYS, series_saved)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_folders(spark, store_dir, schemas.SERIES_ROWS).select(*schemas.SERIES_ROWS.fieldNames())


def refresh_store(
    spark: SparkSession,
    bars: DataFrame,
    store_dir: str,
    tickers=None,
    as_of: dt.date = AS_OF,
    saved_at: dt.datetime = SAVED_AT,
) -> DataFrame:
    """Recompute the three series of ``tickers`` (all when None) from the five
    years up to ``as_of`` and replace exactly those (interval, ticker)
    partitions of the store.  Tickers without bars in the window write
    nothing, so their old series survive.  Returns the rollup states it
    used, for reports.  A rerun writes the same partitions again."""
    window = prices.select_price_history(bars, tickers, as_of)
    states = prices.rollup_states(window)
    fresh = prices.rollups_from_states(states).withColumn("saved_at", F.lit(saved_at).cast("timestamp"))
    folders = len(schemas.INTERVALS) * window.select("ticker").distinct().count()
    sinks.write_folders(fresh.select(*schemas.SERIES_ROWS.fieldNames()), store_dir, STORE_KEYS, folders, replace=True)
    return states


def run_price_rollup_refresh(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, saved_at: dt.datetime = SAVED_AT
) -> DataFrame:
    """The batch refresh: every ticker's daily, monthly and yearly series are
    recomputed from the trailing five years and replace their keys in the
    store; other keys keep their latest stored series.  Returns the store."""
    store_dir = f"{run_dir(spark, 'price_rollup_refresh')}/series_store"
    seed_store(spark, tables_dir, store_dir)
    refresh_store(spark, _bars(spark, tables_dir), store_dir, None, as_of, saved_at)
    return read_store(spark, store_dir)


def run_refresh_request_report(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, saved_at: dt.datetime = SAVED_AT
) -> DataFrame:
    """Serve every refresh request in one batch: the requested tickers are
    recomputed once each (whatever the number of requests) and every request
    gets a row saying what was found."""
    store_dir = f"{run_dir(spark, 'refresh_requests')}/series_store"
    seed_store(spark, tables_dir, store_dir)
    requests = read_table(spark, tables_dir, "api_requests").where(F.col("route") == "refresh")
    keyed = requests.select("request_id", ticker_key("ticker").alias("ticker"))
    wanted = keyed.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    bars = prices.normalize_tickers(_bars(spark, tables_dir)).join(wanted, "ticker", "left_semi")
    states = refresh_store(spark, bars, store_dir, None, as_of, saved_at)
    report = prices.ticker_load_report(states, keyed)
    return report.select("request_id", "ticker", "bars", "daily_rows", "monthly_rows", "yearly_rows", "status")


def run_series_store_compaction(spark: SparkSession, tables_dir: str, appends: int = 4) -> DataFrame:
    """Land all stored series, superseded ones included, with each folder's rows
    in up to ``appends`` files, as so many appends leave them, then merge the
    files of each folder; returns the store."""
    store_dir = f"{run_dir(spark, 'series_compaction')}/series_store"
    stored = read_table(spark, tables_dir, "stored_series")
    rows = series.unpack_series(stored).withColumn("append", F.monotonically_increasing_id() % appends)
    sinks.write_folders(rows, store_dir, STORE_KEYS, appends * stored.count(), spread=["append"])
    compaction.compact(spark, store_dir, schemas.SERIES_ROWS, STORE_KEYS)
    return read_store(spark, store_dir)


def run_series_documents(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, saved_at: dt.datetime = SAVED_AT
) -> DataFrame:
    """The series of the five years up to ``as_of`` in the layout the store
    keeps documents in."""
    window = prices.select_price_history(_bars(spark, tables_dir), None, as_of)
    return series.series_documents(prices.pack_series(prices.all_rollups(window), saved_at))


def run_series_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every single-series lookup request from the store."""
    return series.lookup(read_table(spark, tables_dir, "api_requests"), _store(spark, tables_dir))


def run_all_series_by_interval(spark: SparkSession, tables_dir: str, interval: str = "monthly") -> DataFrame:
    """Every stored ticker's series of one interval, as flat rows."""
    rows = series.series_for_interval(_store(spark, tables_dir), interval)
    return rows.select("ticker", "period", *schemas.AVG_COLUMNS)


def run_available_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers with at least one stored series."""
    return series.list_tickers(read_table(spark, tables_dir, "stored_series"))


def run_open_close_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly average open and close per ticker, in chart order."""
    return series.open_close_series(_store(spark, tables_dir), "monthly")


def run_series_key_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request keys in store form."""
    return series.request_keys(read_table(spark, tables_dir, "api_requests"))


def run_request_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of single-series requests the store can answer, per interval."""
    stored = read_table(spark, tables_dir, "stored_series").select("ticker", "interval")
    return series.hit_rate(read_table(spark, tables_dir, "api_requests"), stored)


def run_stale_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series older than their ticker's newest bar."""
    latest = series.latest_series(read_table(spark, tables_dir, "stored_series"))
    return series.stale_series(latest, _bars(spark, tables_dir))


def run_price_bars_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty bars in a repeatable order."""
    return prices.preview_bars(_bars(spark, tables_dir), 20)


def run_price_bars_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the vendor bars into the typed bar table (partitioned by trade
    month) and quarantine the rows without a bar time; returns the table."""
    out = run_dir(spark, "price_bars_ingest")
    typed, quarantine = prices.ingest_bars(_bars(spark, tables_dir))
    sinks.overwrite(quarantine, f"{out}/quarantine")
    keyed = typed.withColumn("trade_month", F.trunc("trade_date", "month"))
    sinks.write_partitioned(keyed, f"{out}/bars", ["trade_month"])
    table = T.StructType(list(keyed.schema.fields))
    return read(spark, f"{out}/bars", table).select(*typed.columns)


def run_price_bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed bars into the bar table keyed by (ticker, Date); the
    later landing of a bar wins.  Returns the table."""
    out = run_dir(spark, "price_bars_upsert")
    upsert_bars(spark, _bars(spark, tables_dir), f"{out}/bars")
    return read_bar_table(spark, f"{out}/bars")


BAR_TABLE = T.StructType(list(schemas.PRICE_BARS.fields) + [T.StructField("bar_month", T.DateType())])


def read_bar_table(spark: SparkSession, table: str) -> DataFrame:
    return read(spark, table, BAR_TABLE).drop("bar_month")


def upsert_bars(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert a batch of bars into a bar table partitioned by the bar's
    exchange month.  Only the months the batch touches are read, merged and
    rewritten.  Reruns and any split into batches give the same table, and a
    run that stopped half-way is finished by the next one."""
    month = F.trunc(local_day("Date"), "month")
    incoming = prices.latest_landing(batch).withColumn("bar_month", month)
    merged_input = incoming
    sinks.finish_replacement(spark, table, BAR_TABLE, ["bar_month"])
    if path_exists(spark, table):
        touched = incoming.select("bar_month").distinct()
        current = read(spark, table, BAR_TABLE).join(touched, "bar_month", "left_semi")
        merged_input = current.unionByName(incoming)
    merged = prices.latest_landing(merged_input.drop("bar_month")).withColumn("bar_month", month)
    sinks.replace_safely(merged, table, BAR_TABLE, ["bar_month"])


def run_distinct_tickers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate market breadth: distinct tickers with bars per year."""
    return prices.distinct_tickers_per_year(_bars(spark, tables_dir)).select(
        F.col("year").cast("int").alias("year"), "tickers"
    )


def _month_state_schema() -> T.StructType:
    fields = [T.StructField("ticker", T.StringType()), T.StructField("bars", T.LongType())]
    for src in schemas.AVG_SOURCES.values():
        fields += [T.StructField(f"sum_{src}", T.DoubleType()), T.StructField(f"n_{src}", T.LongType())]
    fields += [T.StructField("Month", T.DateType()), T.StructField("batch", T.LongType())]
    return T.StructType(fields)


def merge_late_bars(spark: SparkSession, increment: DataFrame, table: str, batch: int) -> None:
    """Fold late-landing bars into a monthly rollup table kept as mergeable
    state (sums and counts).  Only the ticker-months that the increment touches
    are written, under the number of its ``batch`` (1, 2, ...), and built from
    the versions before it, so running a batch again changes nothing."""
    fresh = prices.period_partials(increment, "monthly").withColumnRenamed("period", "Month")
    touched = fresh.select("ticker", "Month")
    earlier = current_months(read(spark, table, _month_state_schema()).where(F.col("batch") < batch))
    current = earlier.drop("batch").join(touched, ["ticker", "Month"], "left_semi")
    combined = prices.merge_partials(current.unionByName(fresh), ["ticker", "Month"])
    sinks.replace_partitions(combined.withColumn("batch", F.lit(batch).cast("long")), table, ["batch"])


def current_months(states: DataFrame) -> DataFrame:
    """The newest version of each ticker-month."""
    values = [c for c in states.columns if c not in ("ticker", "Month")]
    newest = states.groupBy("ticker", "Month").agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select("ticker", "Month", "newest.*")


def run_late_bar_rollup_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Monthly rollups built from the bars landed before ``cutoff``, then
    brought up to date with the bars landed since; only the touched
    ticker-months are written again.  Returns the means over all bars and
    whether the ticker-month was ``updated``."""
    table = f"{run_dir(spark, 'late_bar_merge')}/monthly_state"
    bars = _bars(spark, tables_dir)
    before = prices.period_partials(bars.where(F.col("ingested_at") < F.lit(cutoff)), "monthly")
    baseline = before.withColumnRenamed("period", "Month").withColumn("batch", F.lit(0).cast("long"))
    sinks.write_partitioned(baseline, table, ["batch"])
    merge_late_bars(spark, bars.where(F.col("ingested_at") >= F.lit(cutoff)), table, 1)
    state = current_months(read(spark, table, _month_state_schema()))
    return state.select("ticker", "Month", *prices.means_of_partials(state), (F.col("batch") > 0).alias("updated"))


def run_series_store_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The landed series beside what a refresh as of ``as_of`` would save:
    missing, surplus and wrong periods of every series."""
    expected = prices.all_rollups(prices.select_price_history(_bars(spark, tables_dir), None, as_of))
    return series.audit(read_table(spark, tables_dir, "stored_series"), expected)
