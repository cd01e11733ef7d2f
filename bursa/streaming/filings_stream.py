"""Filings enriched as they land and appended to the filings store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bursa import schemas
from bursa.operators import filings
from bursa.plans.filings import filings_store_schema
from bursa.sources.tables import read
from bursa.sources.workspace import run_dir
from bursa.streaming.sources import stream_files


def start_filings_stream(
    spark: SparkSession, folder: str, store: str, checkpoint: str, glob: str = "*", once: bool = True
) -> StreamingQuery:
    """Enrich every landed filing and append it to ``store``.  The file sink
    commits each micro-batch with the checkpoint, so each document is
    appended exactly once across restarts; repeated documents in the source
    stay repeated."""
    enriched = filings.enrich(stream_files(spark, folder, schemas.FILINGS, glob))
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_filings_stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed filings through the enrichment until all have
    arrived; returns the filings store."""
    out = run_dir(spark, "filings_stream")
    start_filings_stream(spark, tables_dir, f"{out}/store", f"{out}/checkpoint", "filings.parquet").awaitTermination()
    return read(spark, f"{out}/store", filings_store_schema())
