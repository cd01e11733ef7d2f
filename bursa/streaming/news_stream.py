"""Articles of both feeds summarized as they are scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bursa import schemas
from bursa.operators import news
from bursa.sources.tables import read
from bursa.sources.workspace import run_dir
from bursa.streaming.sources import stream_files

FEEDS = {"stock": "stock_news.parquet", "market": "market_news.parquet"}


def stream_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("feed", T.StringType())]
        + list(schemas.ARTICLES.fields)
        + [T.StructField("berita_json", T.StringType()), T.StructField("summary", schemas.SUMMARY)]
    )


def start_news_stream(
    spark: SparkSession, folder: str, store: str, checkpoint: str, feeds: dict[str, str] = FEEDS, once: bool = True
) -> StreamingQuery:
    """Summarize the articles of every feed as they land and append them to
    ``store``, each with its feed name.  One checkpointed query over the union
    of the feeds: every article is written exactly once across restarts."""
    streams = [
        stream_files(spark, folder, schemas.ARTICLES, glob).select(F.lit(feed).alias("feed"), "*")
        for feed, glob in feeds.items()
    ]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    summarized = news.summarize_news(union).select(*stream_schema().fieldNames())
    writer = (
        summarized.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_news_stream_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds through the summary until all articles have arrived;
    returns the summary store."""
    out = run_dir(spark, "news_stream")
    start_news_stream(spark, tables_dir, f"{out}/store", f"{out}/checkpoint").awaitTermination()
    return read(spark, f"{out}/store", stream_schema())
