"""Intermediate tables and keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.sources.workspace import run_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.  It
    cuts the lineage: an executor lost later costs only the tasks it ran."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A hash over the given columns (all when None).  As the last sort key it
    makes the order of rows the same in every attempt of a task."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in (columns or df.columns)])
