"""Jobs over the XBRL filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.operators import filing_history, filings, prices, profiling
from bursa.sources import sinks
from bursa.sources.tables import read, read_table
from bursa.sources.workspace import path_exists, run_dir, written


def _filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filings")


def enriched_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35 enriched columns of every filing that carries a measure."""
    return filings.enrich(_filings(spark, tables_dir))


def run_filings_enrich_append(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Clean, enrich and append the filings to the filings ``store`` (a new one
    when None); returns the store.  Another run appends them again."""
    store = store or f"{run_dir(spark, 'filings_store')}/enriched"
    sinks.append(enriched_filings(spark, tables_dir), store)
    return read(spark, store, filings_store_schema())


def filings_store_schema() -> T.StructType:
    """Schema of the filings store: the 35 enriched columns."""
    fields = [T.StructField(c, T.StringType()) for c in schemas.IDENTIFIERS]
    fields += [T.StructField(c, T.DoubleType()) for c in schemas.MEASURES + schemas.DERIVED[:-1]]
    fields += [T.StructField("IsProfitable", T.StringType())]
    return T.StructType(fields)


def run_filing_measure_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of measure texts that are not numbers, written beside
    the enriched filings."""
    out = run_dir(spark, "filing_rejects")
    sinks.append(enriched_filings(spark, tables_dir), f"{out}/enriched")
    sinks.overwrite(filings.measure_rejects(_filings(spark, tables_dir)), f"{out}/rejects")
    rejects = T.StructType([T.StructField(c, T.StringType()) for c in ("_id", "EntityCode", "measure", "raw")])
    return read(spark, f"{out}/rejects", rejects)


def run_filing_documents_enrich(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Enrich the raw JSON filings, null measures included, and append them to
    the filings ``store`` (a new one when None); returns the store."""
    store = store or f"{run_dir(spark, 'filings_store')}/enriched"
    sinks.append(filings.enrich_documents(read_table(spark, tables_dir, "filing_documents"), "document"), store)
    return read(spark, store, filings_store_schema())


def upsert_latest_filings(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert raw filings into the current-filings table, partitioned by the
    reporting period: only the periods the batch touches are read, merged
    (latest loaded wins) and rewritten.  Filings without a period share a folder."""
    part = "period"
    period = F.nullif("CurrentPeriodEndDate", F.lit(""))  # an empty partition value is read back as null
    incoming = filings.latest_filings(batch).withColumn(part, period)
    merged_input = incoming
    table_schema = T.StructType(list(schemas.FILINGS.fields) + [T.StructField(part, T.StringType())])
    sinks.finish_replacement(spark, table, table_schema, [part])
    if path_exists(spark, table):
        touched, current = incoming.select(part).distinct(), read(spark, table, table_schema)
        current = current.join(touched, current[part].eqNullSafe(touched[part]), "left_semi")
        merged_input = current.unionByName(incoming)
    merged = filings.latest_filings(merged_input.drop(part)).withColumn(part, period)
    sinks.replace_safely(merged, table, table_schema, [part])


def run_filings_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one current raw filing per issuer and reporting period."""
    out = run_dir(spark, "filings_latest")
    upsert_latest_filings(spark, _filings(spark, tables_dir), f"{out}/current")
    return spark.read.schema(schemas.FILINGS).parquet(f"{out}/current").select(*schemas.FILINGS.fieldNames())


def run_filing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure that an amended filing changed."""
    return filing_history.restatements(_filings(spark, tables_dir))


def run_filings_period_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter change of two ratios of every current filing."""
    return filing_history.quarterly_trend(_filings(spark, tables_dir))


def run_profitability_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filings.ratio_report(enriched_filings(spark, tables_dir))


def run_low_cash_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filings.filter_cash_ratio(enriched_filings(spark, tables_dir))


def run_describe_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every cleaned column."""
    return profiling.describe(enriched_filings(spark, tables_dir), schemas.IDENTIFIERS + schemas.MEASURES)


def run_describe_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the seven derived ratios."""
    return profiling.describe(enriched_filings(spark, tables_dir), profiling.RATIO_COLUMNS)


def run_count_by_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.count_by(enriched_filings(spark, tables_dir), "IsProfitable")


def run_ratio_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(enriched_filings(spark, tables_dir))


def run_log_margin_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.log_margin_histogram(enriched_filings(spark, tables_dir), 20)


def run_cash_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    low = filings.filter_cash_ratio(enriched_filings(spark, tables_dir))
    return profiling.histogram(low, F.col("CashToAssetRatio"), 15)


def run_ratio_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.ratio_density(enriched_filings(spark, tables_dir))


def run_margin_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of the profit margin per profit label."""
    margins = enriched_filings(spark, tables_dir).select("IsProfitable", "ProfitMargin").where("ProfitMargin is not null")
    return profiling.box_stats(written(margins, "profit_margins"))


def run_margin_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles(enriched_filings(spark, tables_dir))


def run_ratio_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.scatter(enriched_filings(spark, tables_dir))


def run_ratio_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.pairs(enriched_filings(spark, tables_dir))


def run_entity_yearly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer and year: filings, profitable filings and mean margin, beside
    the year's average close of the issuer's ticker.  Both sides are
    aggregated to (issuer, year) before the join."""
    enriched = filings.enrich(_filings(spark, tables_dir), keep=["CurrentPeriodEndDate"])
    yearly = (
        enriched.where(F.col("EntityCode").isNotNull())
        .withColumn("year", F.year(F.to_date("CurrentPeriodEndDate")))
        .groupBy("EntityCode", "year")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            F.count_if(F.col("IsProfitable") == "Untung").alias("profitable"),
            F.avg("ProfitMargin").alias("mean_margin"),
        )
    )
    closes = prices.close_by_period(read_table(spark, tables_dir, "price_bars"), "yearly")
    closes = closes.select(F.col("ticker"), F.year("period").alias("year"), "avg_close")
    joined = yearly.join(
        closes,
        (F.concat(yearly.EntityCode, F.lit(".JK")) == closes.ticker) & (yearly.year == closes.year),
        "left",
    )
    return joined.select(
        "EntityCode",
        yearly.year.cast("int").alias("year"),
        F.col("filings").cast("bigint"),
        F.col("profitable").cast("bigint"),
        "mean_margin",
        "avg_close",
    )

