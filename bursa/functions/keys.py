"""Keys of the series store: tickers are upper case, intervals lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ticker_key(ticker: Column | str) -> Column:
    """Store key of a ticker: upper-cased, nothing trimmed."""
    return F.upper(F.col(ticker) if isinstance(ticker, str) else ticker)


def interval_key(interval: Column | str) -> Column:
    """Store key of an interval: lower-cased, nothing trimmed."""
    return F.lower(F.col(interval) if isinstance(interval, str) else interval)
