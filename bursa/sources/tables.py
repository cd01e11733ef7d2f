"""Readers of the landed tables, always with their declared schema.

Each reader takes a format and options so the same job runs over Parquet,
JSON or any other source Spark can load.  An explicit schema means no
inference pass and lets absent fields read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bursa import schemas


def read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Load ``path`` with a fixed schema."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a Parquet table of many partition folders.  Spark would start a task
    for each folder to list; here every core lists its share of them."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))
    try:
        return read(spark, path, schema)
    finally:
        spark.conf.set(setting, before)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the landed tables of ``tables_dir`` by name."""
    return read(spark, table_path(tables_dir, name), schemas.TABLE_SCHEMAS[name])


def scan_prices(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    return read(spark, source, schemas.PRICE_BARS, fmt, **options)


def scan_filings(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    return read(spark, source, schemas.FILINGS, fmt, **options)


def scan_news(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    return read(spark, source, schemas.ARTICLES, fmt, **options)


def scan_requests(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    return read(spark, source, schemas.API_REQUESTS, fmt, **options)


def scan_stored_series(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    return read(spark, source, schemas.STORED_SERIES, fmt, **options)
