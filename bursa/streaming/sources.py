"""Streaming readers of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_files(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*", fmt: str = "parquet", **options
) -> DataFrame:
    """Stream what has landed in ``folder`` under names that match ``glob``,
    oldest first: single files, and the part files of tables that are folders.
    A micro-batch takes all files that have landed; ``options`` such as
    ``maxBytesPerTrigger`` can limit it."""
    # In braces a plain name is a pattern, too; only patterns may name single files.
    path = folder if glob == "*" else f"{folder.rstrip('/')}/{{{glob}}}"
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("latestFirst", "false")
        .options(**options)
        .load(path)
    )
