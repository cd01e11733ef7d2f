"""Article summaries and the reports built on them.

The summary is one native projection: JSON packing plus eighteen regular
expressions evaluated by the JVM, in the same code-generated stage as the
scan - no Python worker, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursa.functions import news_rules as rules
from bursa.functions.articles import article_from_json, article_to_json, is_json_object
from bursa.functions.calendar import MARKET_TZ, local_day

ERROR_FIELDS = ("Siapa", "Apa", "Kapan", "Di mana", "Mengapa", "Bagaimana")


def add_json(articles: DataFrame) -> DataFrame:
    return articles.withColumn("berita_json", article_to_json(F.col("judul"), F.col("konten"), F.col("tanggal_artikel")))


def summarize_json(json_text):
    """Summary of packed JSON text; NULL, malformed or non-object text gives
    the error result of six empty strings."""
    a = article_from_json(json_text)
    real = rules.summary(a["judul"], a["konten"], a["tanggal_artikel"])
    return F.when(is_json_object(json_text), real).otherwise(rules.empty_summary())


def summarize_news(articles: DataFrame) -> DataFrame:
    """Every article with its packed JSON and its six-facet summary.  The
    summary reads the fields straight from the columns: reading them back
    from the JSON just packed gives the same text (NULL as '')."""
    packed = add_json(articles)
    return packed.withColumn("summary", rules.summary(F.col("judul"), F.col("konten"), F.col("tanggal_artikel")))


def is_error_summary(summary_col) -> object:
    cond = F.lit(True)
    for f in ERROR_FIELDS:
        cond = cond & (summary_col[f]["value"] == "")
    return cond


def count_processed(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: articles read and articles with a real summary, computed from
    the packed JSON the way the stored summary is."""
    parts = []
    for feed, articles in feeds.items():
        s = summarize_json(article_to_json(F.col("judul"), F.col("konten"), F.col("tanggal_artikel")))
        parts.append(
            articles.agg(
                F.count(F.lit(1)).alias("articles"), F.count_if(~is_error_summary(s)).alias("processed")
            ).select(F.lit(feed).alias("feed"), "articles", "processed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TITLE_CODE = r"^([A-Za-z]{2,5}):"


def headline_ticker(title: str = "judul") -> Column:
    """Ticker ('CODE.JK') of a title that starts with a code and a colon."""
    return F.concat(F.upper(F.regexp_extract(title, TITLE_CODE, 1)), F.lit(".JK"))


def headline_tickers(articles: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Articles whose title starts with a 2-5 letter code and a colon, keyed by
    the ticker ('CODE.JK') and the exchange month they were scraped in."""
    return articles.where(F.col("judul").rlike(TITLE_CODE)).select(
        headline_ticker().alias("ticker"),
        F.trunc(local_day("scraped_at", tz), "month").alias("month"),
    )
