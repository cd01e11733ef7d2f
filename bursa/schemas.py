"""Declared schemas of the landed tables and the fixed column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 XBRL measures a filing may carry, in their canonical order.
MEASURES: tuple[str, ...] = (
    "RevenueFromInsurancePremiums",
    "ProfitLossBeforeIncomeTax",
    "CashAndCashEquivalentsCashFlows",
    "NetCashFlowsReceivedFromUsedInOperatingActivities",
    "NetCashFlowsReceivedFromUsedInInvestingActivities",
    "NetCashFlowsReceivedFromUsedInFinancingActivities",
    "ClaimExpenses",
    "GeneralAndAdministrativeExpenses",
    "CommissionIncome",
    "CommissionExpenses",
    "TaxBenefitExpenses",
    "OtherComprehensiveIncome",
    "DividendsReceivedFromInvestingActivities",
    "OtherCashInflowsOutflowsFromInvestingActivities",
    "NetIncreaseDecreaseInCashAndCashEquivalents",
    "EffectOfExchangeRateChangesOnCashAndCashEquivalents",
    "OtherCashInflowsOutflowsFromOperatingActivities",
    "Assets",
    "Equity",
    "EquityPositionEndOfThePeriod",
    "Cash",
    "ProfitFromOperation",
    "RevenueFromTradingTransactions",
    "OtherOperatingExpenses",
)

# Derived filing columns, in the order they are appended.
DERIVED: tuple[str, ...] = (
    "TotalNetCashFlow",
    "ProfitMargin",
    "OperatingCashFlowRatio",
    "FinancingDependenceRatio",
    "InvestingToOperatingRatio",
    "OperatingExpenseRatio",
    "NetCommission",
    "CashToAssetRatio",
    "IsProfitable",
)

IDENTIFIERS: tuple[str, ...] = ("EntityCode", "EntityName")
ENRICHED_COLUMNS: tuple[str, ...] = IDENTIFIERS + MEASURES + DERIVED

PRICE_COLUMNS: tuple[str, ...] = ("Open", "High", "Low", "Close", "Volume")
AVG_COLUMNS: tuple[str, ...] = ("Avg_Open", "Avg_Close", "Avg_High", "Avg_Low", "Avg_Volume")
# Which raw column each average is taken over.
AVG_SOURCES: dict[str, str] = {
    "Avg_Open": "Open",
    "Avg_Close": "Close",
    "Avg_High": "High",
    "Avg_Low": "Low",
    "Avg_Volume": "Volume",
}
INTERVALS: tuple[str, ...] = ("daily", "monthly", "yearly")
# Name of the period column of each interval's rollup.
PERIOD_NAMES: dict[str, str] = {"daily": "Date", "monthly": "Month", "yearly": "Year"}

PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FILINGS = T.StructType(
    [T.StructField("_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in IDENTIFIERS]
    + [T.StructField(c, T.StringType()) for c in MEASURES]
    + [
        T.StructField("CurrentPeriodEndDate", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("judul", T.StringType()),
        T.StructField("konten", T.StringType()),
        T.StructField("tanggal_artikel", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STORED_ROW = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Month", T.TimestampNTZType()),
        T.StructField("Year", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in AVG_COLUMNS]
)

STORED_SERIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("data", T.ArrayType(STORED_ROW)),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# Flat layout of the series store: one row per (ticker, interval, period).
SERIES_ROWS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("period", T.DateType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in AVG_COLUMNS]
    + [T.StructField("saved_at", T.TimestampType())]
)

SUMMARY_FACETS: tuple[str, ...] = ("Apa", "Siapa", "Kapan", "Di mana", "Mengapa", "Bagaimana")
SUMMARY = T.StructType(
    [T.StructField(f, T.StructType([T.StructField("value", T.StringType())])) for f in SUMMARY_FACETS]
)

FILING_DOCUMENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "filings": FILINGS,
    "filing_documents": FILING_DOCUMENTS,
    "stock_news": ARTICLES,
    "market_news": ARTICLES,
    "api_requests": API_REQUESTS,
    "stored_series": STORED_SERIES,
}
