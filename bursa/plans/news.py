"""Jobs over the two news feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa import schemas
from bursa.functions import news_rules as rules
from bursa.functions.articles import article_from_json, article_to_json
from bursa.functions.calendar import local_day
from bursa.operators import company_links, news, prices, topics
from bursa.sources import sinks
from bursa.sources.tables import read, read_table
from bursa.sources.workspace import run_dir

def summarized_schema() -> T.StructType:
    """Schema of a feed's summary table."""
    return T.StructType(
        list(schemas.ARTICLES.fields)
        + [T.StructField("berita_json", T.StringType()), T.StructField("summary", schemas.SUMMARY)]
    )


def _articles(spark: SparkSession, tables_dir: str, feed: str = "stock_news") -> DataFrame:
    return read_table(spark, tables_dir, feed)


def summarize_feed(spark: SparkSession, tables_dir: str, feed: str, target: str | None = None) -> DataFrame:
    """Summarize one feed and overwrite the feed's summary table ``target`` (a
    new one when None); returns the table as written."""
    target = target or f"{run_dir(spark, feed + '_summary')}/summary"
    sinks.overwrite(news.summarize_news(_articles(spark, tables_dir, feed)), target)
    return read(spark, target, summarized_schema())


def run_stock_news_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_feed(spark, tables_dir, "stock_news")


def run_market_news_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_feed(spark, tables_dir, "market_news")


def _packed():
    return article_to_json(F.col("judul"), F.col("konten"), F.col("tanggal_artikel"))


def run_article_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _articles(spark, tables_dir).select("_id", _packed().alias("berita_json"))


def run_article_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    back = _articles(spark, tables_dir).select("_id", article_from_json(_packed()).alias("a"))
    return back.select("_id", "a.judul", "a.konten", "a.tanggal_artikel")


def _facet(spark: SparkSession, tables_dir: str, name: str, value) -> DataFrame:
    return _articles(spark, tables_dir).select("_id", value.alias(name))


def _title():
    return F.col("judul")


def _body():
    return F.col("konten")


def _date():
    return F.col("tanggal_artikel")


def run_news_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "company", rules.company(_title(), _body()))


def run_news_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "speaker", rules.speaker(_body()))


def run_news_who(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "who", rules.who(_title(), _body()))


def run_news_what(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "what", rules.what(_title(), _body()))


def run_news_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "when", rules.when(_date(), _body()))


def run_news_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "where", rules.where(_body()))


def run_news_why(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "why", rules.why(_body()))


def run_news_how(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facet(spark, tables_dir, "how", rules.how(_body()))


def run_count_processed_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles read and articles that received a real summary, per feed."""
    feeds = {"stock": _articles(spark, tables_dir, "stock_news"), "market": _articles(spark, tables_dir, "market_news")}
    return news.count_processed(feeds)


def run_ticker_news_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month: headlines about it beside its average close.
    Headlines and bars are each aggregated to (ticker, month) first."""
    heads = news.headline_tickers(_articles(spark, tables_dir)).groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("articles")
    )
    closes = prices.close_by_period(read_table(spark, tables_dir, "price_bars"), "monthly")
    closes = closes.withColumnRenamed("period", "month")
    return heads.join(closes, ["ticker", "month"], "left").select("ticker", "month", "articles", "avg_close")


def _both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    stock, market = (_articles(spark, tables_dir, f"{feed}_news").withColumn("feed", F.lit(feed)) for feed in ("stock", "market"))
    return stock.unionByName(market)


def run_news_company_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed companies that every article of both feeds names."""
    return company_links.link_companies(_both_feeds(spark, tables_dir), read_table(spark, tables_dir, "filings"))


def run_news_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics that both feeds write about, and their share month by month."""
    dated = _both_feeds(spark, tables_dir).withColumn("month", F.trunc(local_day("scraped_at"), "month"))
    return topics.monthly_topics(dated)
