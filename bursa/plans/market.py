"""Jobs over price history: splits, gaps, risk, the market index and news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.functions.calendar import local_day
from bursa.operators import market, news, panel
from bursa.sources.tables import read_table


def run_split_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bars on the basis of their ticker's newest shares."""
    return market.split_adjusted(read_table(spark, tables_dir, "price_bars"))


def run_missing_bar_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trading days to download again, per ticker."""
    return market.missing_runs(read_table(spark, tables_dir, "price_bars"))


def run_ticker_yearly_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth, volatility and deepest fall per ticker and year."""
    return market.yearly_risk(read_table(spark, tables_dir, "price_bars"))


def run_market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equally weighted index of all tickers, day by day."""
    return market.market_index(read_table(spark, tables_dir, "price_bars"))


def run_news_price_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes before and after every stock-news article about a ticker."""
    articles = read_table(spark, tables_dir, "stock_news").where(F.col("judul").rlike(news.TITLE_CODE))
    events = articles.select("_id", news.headline_ticker().alias("ticker"), local_day("scraped_at").alias("day"))
    around = market.closes_around(events, read_table(spark, tables_dir, "price_bars"))
    closes = ("day_before", "close_before", "day_after", "close_after")
    return around.select("_id", "ticker", F.col("day").alias("article_day"), *closes, "ratio")


def run_point_in_time_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end closes beside the newest filing known by then."""
    return panel.point_in_time(read_table(spark, tables_dir, "price_bars"), read_table(spark, tables_dir, "filings"))


def run_profit_label_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What monthly portfolios of profitable and of unprofitable issuers earned."""
    return panel.label_portfolios(run_point_in_time_panel(spark, tables_dir))
