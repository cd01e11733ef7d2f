"""DuckDB statements that state what several jobs return, over the landed
tables registered as views under their own names.  Tests compare the jobs
with them."""

from __future__ import annotations

from bursa.schemas import AVG_COLUMNS, MEASURES

_DAY = "CAST(timezone('Asia/Jakarta', \"Date\") AS DATE)"
_MEANS = (
    'avg("Open") AS Avg_Open, avg("Close") AS Avg_Close, avg("High") AS Avg_High, '
    'avg("Low") AS Avg_Low, avg(CAST("Volume" AS DOUBLE)) AS Avg_Volume'
)


def _rollup(period_expr: str, name: str) -> str:
    return (
        f'SELECT upper(ticker) AS ticker, {period_expr} AS "{name}", {_MEANS} '
        f'FROM price_bars WHERE "Date" IS NOT NULL GROUP BY ALL'
    )


DAILY_ROLLUP_SQL = _rollup(_DAY, "Date")
MONTHLY_ROLLUP_SQL = _rollup(f"CAST(date_trunc('month', {_DAY}) AS DATE)", "Month")
YEARLY_ROLLUP_SQL = _rollup(f"CAST(date_trunc('year', {_DAY}) AS DATE)", "Year")

SELECT_PRICE_HISTORY_SQL = f"""
SELECT upper(ticker) AS ticker, "Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits", ingested_at
FROM price_bars
WHERE upper(ticker) IN ('QBNK.JK', 'XTLM.JK', 'ZKON.JK')
  AND "Date" IS NOT NULL AND {_DAY} > DATE '2019-12-30' AND {_DAY} <= DATE '2024-12-30'
"""

_LATEST_ROWS = """
WITH latest AS (
  SELECT ticker, "interval", arg_max(data, saved_at) AS data, max(saved_at) AS saved_at
  FROM stored_series GROUP BY ticker, "interval"
), flat AS (
  SELECT ticker, "interval", saved_at, unnest(data) AS e FROM latest
), store AS (
  SELECT ticker, "interval", CAST(coalesce(e."Date", e."Month", e."Year") AS DATE) AS period,
         e.Avg_Open AS Avg_Open, e.Avg_Close AS Avg_Close, e.Avg_High AS Avg_High,
         e.Avg_Low AS Avg_Low, e.Avg_Volume AS Avg_Volume, saved_at
  FROM flat
)
"""

SERIES_LOOKUP_BATCH_SQL = (
    _LATEST_ROWS
    + """
SELECT r.request_id, s.ticker, s."interval", s.period, s.Avg_Open, s.Avg_Close, s.Avg_High, s.Avg_Low, s.Avg_Volume
FROM api_requests r JOIN store s ON upper(r.ticker) = s.ticker AND lower(r."interval") = s."interval"
WHERE r.route = 'series'
"""
)

ALL_SERIES_BY_INTERVAL_SQL = (
    _LATEST_ROWS
    + """SELECT ticker, period, Avg_Open, Avg_Close, Avg_High, Avg_Low, Avg_Volume FROM store WHERE "interval" = 'monthly'"""
)

OPEN_CLOSE_CHART_SERIES_SQL = (
    _LATEST_ROWS
    + """SELECT ticker, period, Avg_Open, Avg_Close FROM store WHERE "interval" = 'monthly' ORDER BY ticker, period"""
)

AVAILABLE_TICKERS_SQL = "SELECT DISTINCT ticker FROM stored_series"

SERIES_KEY_NORMALIZE_SQL = (
    'SELECT request_id, route, upper(ticker) AS ticker_key, lower("interval") AS interval_key FROM api_requests'
)

REQUEST_HIT_RATE_SQL = """
WITH keys AS (SELECT DISTINCT ticker, "interval" FROM stored_series),
req AS (
  SELECT upper(r.ticker) AS t, lower(r."interval") AS i,
         EXISTS (SELECT 1 FROM keys k WHERE k.ticker = upper(r.ticker) AND k."interval" = lower(r."interval")) AS hit
  FROM api_requests r WHERE r.route = 'series'
)
SELECT i AS "interval", count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS hit_rate
FROM req GROUP BY i
"""

STALE_SERIES_REPORT_SQL = """
WITH latest AS (SELECT ticker, "interval", max(saved_at) AS saved_at FROM stored_series GROUP BY ALL),
last AS (SELECT upper(ticker) AS ticker, max("Date") AS last_bar FROM price_bars WHERE "Date" IS NOT NULL GROUP BY 1)
SELECT l.ticker, l."interval", l.saved_at, b.last_bar,
       (b.last_bar IS NOT NULL AND b.last_bar > l.saved_at) AS stale, b.last_bar IS NULL AS no_bars
FROM latest l LEFT JOIN last b ON b.ticker = l.ticker
"""

DISTINCT_TICKERS_EXACT_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS "year", count(DISTINCT upper(ticker)) AS tickers
FROM price_bars WHERE "Date" IS NOT NULL GROUP BY 1
"""

REFRESH_REQUEST_REPORT_SQL = f"""
WITH win AS (
  SELECT upper(ticker) AS ticker, {_DAY} AS d FROM price_bars
  WHERE "Date" IS NOT NULL AND {_DAY} > DATE '2019-12-30' AND {_DAY} <= DATE '2024-12-30'
), per AS (
  SELECT ticker, count(*) AS bars, count(DISTINCT d) AS daily_rows,
         count(DISTINCT date_trunc('month', d)) AS monthly_rows, count(DISTINCT date_trunc('year', d)) AS yearly_rows
  FROM win GROUP BY ticker
)
SELECT r.request_id, upper(r.ticker) AS ticker, coalesce(p.bars, 0) AS bars, coalesce(p.daily_rows, 0) AS daily_rows,
       coalesce(p.monthly_rows, 0) AS monthly_rows, coalesce(p.yearly_rows, 0) AS yearly_rows,
       CASE WHEN coalesce(p.bars, 0) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM api_requests r LEFT JOIN per p ON p.ticker = upper(r.ticker)
WHERE r.route = 'refresh'
"""

PRICE_BARS_UPSERT_SQL = """
SELECT DISTINCT ON (upper(ticker), "Date") upper(ticker) AS ticker, "Date", "Open", "High", "Low", "Close",
       "Volume", "Dividends", "Stock_Splits", ingested_at
FROM price_bars WHERE "Date" IS NOT NULL
ORDER BY upper(ticker), "Date", ingested_at DESC, "Open" DESC NULLS LAST, "High" DESC NULLS LAST,
         "Low" DESC NULLS LAST, "Close" DESC NULLS LAST, "Volume" DESC NULLS LAST, "Dividends" DESC NULLS LAST,
         "Stock_Splits" DESC NULLS LAST
"""

# A decimal number with optional surrounding white space (ASCII in the tests).
_NUM_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _clean(m: str) -> str:
    return (
        f"CASE WHEN regexp_matches(\"{m}\", '{_NUM_RE}') THEN coalesce(CAST(trim(\"{m}\") AS DOUBLE), 0) "
        f'ELSE 0 END AS "{m}"'
    )


_ANY = " OR ".join(f'"{m}" IS NOT NULL' for m in MEASURES)
_CLEANED = "SELECT EntityCode, EntityName, CurrentPeriodEndDate, " + ", ".join(_clean(m) for m in MEASURES) + f" FROM filings WHERE {_ANY}"
_EPS = "1e-9"


def _div(num: str, den: str) -> str:
    return f"{num} / NULLIF({den} + {_EPS}, 0)"


_OPS = '"NetCashFlowsReceivedFromUsedInOperatingActivities"'
_INV = '"NetCashFlowsReceivedFromUsedInInvestingActivities"'
_FIN = '"NetCashFlowsReceivedFromUsedInFinancingActivities"'
_REV = '"RevenueFromInsurancePremiums"'
_PBT = '"ProfitLossBeforeIncomeTax"'
ENRICHED_SQL = (
    f"WITH c AS ({_CLEANED}) SELECT EntityCode, EntityName, "
    + ", ".join(f'"{m}"' for m in MEASURES)
    + f", {_OPS} + {_INV} + {_FIN} AS TotalNetCashFlow"
    + f", {_div(_PBT, _REV)} AS ProfitMargin"
    + f", {_div(_OPS, _REV)} AS OperatingCashFlowRatio"
    + f", {_div(_FIN, f'({_OPS} + {_INV} + {_FIN})')} AS FinancingDependenceRatio"
    + f", {_div(_INV, _OPS)} AS InvestingToOperatingRatio"
    + f", {_div('(\"GeneralAndAdministrativeExpenses\" + \"OtherOperatingExpenses\")', _REV)} AS OperatingExpenseRatio"
    + ', "CommissionIncome" - "CommissionExpenses" AS NetCommission'
    + f', {_div(chr(34) + "Cash" + chr(34), chr(34) + "Assets" + chr(34))} AS CashToAssetRatio'
    + f", CASE WHEN {_PBT} > 0 THEN 'Untung' ELSE 'Rugi' END AS IsProfitable"
    + ", CurrentPeriodEndDate FROM c"
)

FILINGS_ENRICH_APPEND_SQL = (
    "SELECT * EXCLUDE (CurrentPeriodEndDate) FROM (" + ENRICHED_SQL + ")"
)

COUNT_BY_PROFITABILITY_SQL = f"SELECT IsProfitable, count(*) AS count FROM ({ENRICHED_SQL}) GROUP BY 1"

LOW_CASH_FILINGS_SQL = (
    f"SELECT * EXCLUDE (CurrentPeriodEndDate) FROM ({ENRICHED_SQL}) "
    "WHERE CashToAssetRatio IS NOT NULL AND CashToAssetRatio <> 0 AND CashToAssetRatio < 0.05"
)

PROFITABILITY_RATIO_REPORT_SQL = (
    "SELECT EntityName, IsProfitable, ProfitMargin, OperatingCashFlowRatio, FinancingDependenceRatio, "
    "InvestingToOperatingRatio, OperatingExpenseRatio, CashToAssetRatio, NetCommission "
    f"FROM ({ENRICHED_SQL})"
)

RATIO_SCATTER_SQL = f"SELECT ProfitMargin, OperatingCashFlowRatio FROM ({ENRICHED_SQL})"

FILING_MEASURE_REJECTS_SQL = (
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT _id, EntityCode, '{m}' AS measure, \"{m}\" AS raw FROM filings" for m in MEASURES)
    + f") SELECT * FROM long WHERE raw IS NOT NULL AND NOT regexp_matches(raw, '{_NUM_RE}')"
)

FILINGS_LATEST_UPSERT_SQL = """
SELECT DISTINCT ON (EntityCode, CurrentPeriodEndDate) *
FROM filings WHERE EntityCode IS NOT NULL
ORDER BY EntityCode, CurrentPeriodEndDate, loaded_at DESC, _id DESC
"""

RATIO_CORRELATION_SQL = (
    f"WITH e AS ({ENRICHED_SQL}), cols AS (SELECT unnest(['ProfitMargin', 'OperatingCashFlowRatio', "
    "'FinancingDependenceRatio', 'InvestingToOperatingRatio', 'OperatingExpenseRatio']) AS c), "
    "long AS (SELECT row_number() OVER () AS rid, * FROM e) "
    "SELECT a.c AS x, b.c AS y, CASE WHEN a.c = b.c THEN CASE WHEN r IS NOT NULL THEN 1.0 END ELSE r END AS r FROM cols a, cols b, "
    "LATERAL (SELECT CASE WHEN count(*) >= 2 AND stddev_samp(vx) > 0 AND stddev_samp(vy) > 0 "
    "THEN covar_samp(vx, vy) / (stddev_samp(vx) * stddev_samp(vy)) END AS r FROM ("
    "SELECT (CASE a.c WHEN 'ProfitMargin' THEN ProfitMargin WHEN 'OperatingCashFlowRatio' THEN OperatingCashFlowRatio "
    "WHEN 'FinancingDependenceRatio' THEN FinancingDependenceRatio WHEN 'InvestingToOperatingRatio' THEN InvestingToOperatingRatio "
    "ELSE OperatingExpenseRatio END) AS vx, (CASE b.c WHEN 'ProfitMargin' THEN ProfitMargin WHEN 'OperatingCashFlowRatio' "
    "THEN OperatingCashFlowRatio WHEN 'FinancingDependenceRatio' THEN FinancingDependenceRatio WHEN 'InvestingToOperatingRatio' "
    "THEN InvestingToOperatingRatio ELSE OperatingExpenseRatio END) AS vy FROM long) WHERE vx IS NOT NULL AND vy IS NOT NULL)"
)

_HIST = """
WITH v AS ({values}), s AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s WHERE lo0 IS NOT NULL),
c AS (SELECT CAST(least(floor((v - lo) / (hi - lo) * {n}), {n} - 1) AS INTEGER) AS bin, count(*) AS cnt FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range({n}))
SELECT g.bin, lo + g.bin * ((hi - lo) / {n}) AS lower, lo + g.bin * ((hi - lo) / {n}) + (hi - lo) / {n} AS upper,
       coalesce(c.cnt, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

LOG_MARGIN_HISTOGRAM_SQL = _HIST.format(
    values=f"SELECT ln(1 + ProfitMargin) AS v FROM ({ENRICHED_SQL}) WHERE ProfitMargin > -1 AND isfinite(ln(1 + ProfitMargin))",
    n=20,
)
CASH_RATIO_HISTOGRAM_SQL = _HIST.format(
    values=f"SELECT CashToAssetRatio AS v FROM ({ENRICHED_SQL}) WHERE CashToAssetRatio IS NOT NULL "
    "AND CashToAssetRatio <> 0 AND CashToAssetRatio < 0.05 AND isfinite(CashToAssetRatio)",
    n=15,
)

MARGIN_BOX_STATS_SQL = f"""
WITH e AS (SELECT IsProfitable, ProfitMargin AS v FROM ({ENRICHED_SQL}) WHERE ProfitMargin IS NOT NULL),
q AS (SELECT IsProfitable, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM e GROUP BY 1)
SELECT q.IsProfitable, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN e USING (IsProfitable) GROUP BY q.IsProfitable, n, q1, median, q3
"""

ENTITY_YEARLY_PROFILE_SQL = f"""
WITH f AS (
  SELECT EntityCode, CAST(year(CAST(CurrentPeriodEndDate AS DATE)) AS INTEGER) AS "year", count(*) AS filings,
         count(*) FILTER (WHERE IsProfitable = 'Untung') AS profitable, avg(ProfitMargin) AS mean_margin
  FROM ({ENRICHED_SQL}) WHERE EntityCode IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT upper(ticker) AS ticker, CAST(year({_DAY}) AS INTEGER) AS "year", avg("Close") AS avg_close
  FROM price_bars WHERE "Date" IS NOT NULL GROUP BY 1, 2
)
SELECT f.EntityCode, f."year", f.filings, f.profitable, f.mean_margin, p.avg_close
FROM f LEFT JOIN p ON p.ticker = f.EntityCode || '.JK' AND p."year" = f."year"
"""

TICKER_NEWS_COVERAGE_SQL = f"""
WITH a AS (
  SELECT upper(regexp_extract(judul, '^([A-Za-z]{{2,5}}):', 1)) || '.JK' AS ticker,
         CAST(date_trunc('month', CAST(timezone('Asia/Jakarta', scraped_at) AS DATE)) AS DATE) AS "month"
  FROM stock_news WHERE regexp_matches(judul, '^[A-Za-z]{{2,5}}:')
), h AS (SELECT ticker, "month", count(*) AS articles FROM a GROUP BY 1, 2),
p AS (
  SELECT upper(ticker) AS ticker, CAST(date_trunc('month', {_DAY}) AS DATE) AS "month", avg("Close") AS avg_close
  FROM price_bars WHERE "Date" IS NOT NULL GROUP BY 1, 2
)
SELECT h.ticker, h."month", h.articles, p.avg_close FROM h LEFT JOIN p USING (ticker, "month")
"""

COUNT_PROCESSED_NEWS_SQL = """
SELECT 'stock' AS feed, count(*) AS articles, count(*) AS processed FROM stock_news
UNION ALL
SELECT 'market', count(*), count(*) FROM market_news
"""

LATE_BAR_ROLLUP_MERGE_SQL = f"""
SELECT upper(ticker) AS ticker, CAST(date_trunc('month', {_DAY}) AS DATE) AS "Month", {_MEANS},
       bool_or(ingested_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS updated
FROM price_bars WHERE "Date" IS NOT NULL GROUP BY ALL
"""

BARS_STREAM_DAILY_ROLLUP_SQL = f"""
SELECT upper(ticker) AS ticker, {_DAY} AS "Date", {_MEANS}, count(*) AS bars
FROM price_bars
WHERE "Date" IS NOT NULL AND epoch_us(ingested_at) - epoch_us("Date") <= 604800000000
GROUP BY ALL
"""

PRICE_BARS_INGEST_SQL = f"""
SELECT upper(ticker) AS ticker, "Date" AS bar_time, {_DAY} AS trade_date, "Open", "High", "Low", "Close", "Volume",
       "Dividends", "Stock_Splits" AS stock_splits, ingested_at
FROM price_bars WHERE "Date" IS NOT NULL
"""

PRICE_BARS_PREVIEW_SQL = """
SELECT upper(ticker) AS ticker, "Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits", ingested_at
FROM price_bars
ORDER BY upper(ticker) NULLS FIRST, "Date" NULLS FIRST, ingested_at NULLS FIRST, "Open" NULLS FIRST, "High" NULLS FIRST,
         "Low" NULLS FIRST, "Close" NULLS FIRST, "Volume" NULLS FIRST, "Dividends" NULLS FIRST, "Stock_Splits" NULLS FIRST
LIMIT 20
"""

ARTICLE_FROM_JSON_SQL = """
SELECT _id, coalesce(judul, '') AS judul, coalesce(konten, '') AS konten, coalesce(tanggal_artikel, '') AS tanggal_artikel
FROM stock_news
"""

_POSITIVE = "{0} > 0 AND isfinite({0})"
_ADJUSTED = f"""
WITH kept AS ({PRICE_BARS_UPSERT_SQL}),
splits AS (SELECT ticker, "Date", "Stock_Splits" AS ratio FROM kept WHERE {_POSITIVE.format('"Stock_Splits"')}),
factors AS (
  SELECT k.ticker, k."Date", product(s.ratio) AS factor
  FROM kept k JOIN splits s ON s.ticker = k.ticker AND s."Date" > k."Date" GROUP BY 1, 2
), adjusted AS (
  SELECT ticker, "Date", "Open" / f AS "Open", "High" / f AS "High", "Low" / f AS "Low", "Close" / f AS "Close",
         "Volume" * f AS "Volume", f AS factor
  FROM (SELECT k.*, coalesce(x.factor, 1.0) AS f FROM kept k LEFT JOIN factors x USING (ticker, "Date"))
), closes AS (
  SELECT ticker, {_DAY} AS "day", arg_max("Close", "Date") AS c FROM adjusted WHERE {_POSITIVE.format('"Close"')} GROUP BY 1, 2
), steps AS (
  SELECT *, year("day") AS y, c / lag(c) OVER (PARTITION BY ticker ORDER BY "day") AS step,
         c / max(c) OVER (PARTITION BY ticker, year("day") ORDER BY "day") AS fall
  FROM closes
)
"""

SPLIT_ADJUSTED_BARS_SQL = _ADJUSTED + "SELECT * FROM adjusted"

TICKER_YEARLY_RISK_SQL = (
    _ADJUSTED
    + """, years AS (
  SELECT ticker, y, count(*) AS days, arg_max(c, "day") AS last_close, stddev_samp(step) AS volatility, min(fall) AS trough
  FROM steps GROUP BY 1, 2
)
SELECT ticker, CAST(y AS INTEGER) AS "year", days, last_close,
       last_close / lag(last_close) OVER (PARTITION BY ticker ORDER BY y) AS growth, volatility, trough
FROM years"""
)

MARKET_INDEX_SQL = (
    _ADJUSTED
    + """, days AS (
  SELECT "day", count(*) AS tickers, count(*) FILTER (WHERE step > 1 + 1e-9) AS rising,
         count(*) FILTER (WHERE step < 1 - 1e-9) AS falling, avg(step) AS change
  FROM steps WHERE step IS NOT NULL GROUP BY 1
)
SELECT *, 100 * product(change) OVER (ORDER BY "day") AS level FROM days"""
)

MISSING_BAR_RUNS_SQL = f"""
WITH present AS (SELECT DISTINCT upper(ticker) AS ticker, {_DAY} AS d FROM price_bars WHERE "Date" IS NOT NULL),
span AS (SELECT ticker, min(d) AS lo, max(d) AS hi FROM present GROUP BY 1),
cal AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM present)),
gone AS (
  SELECT s.ticker, c.d, c.n - row_number() OVER (PARTITION BY s.ticker ORDER BY c.n) AS run
  FROM span s JOIN cal c ON c.d BETWEEN s.lo AND s.hi ANTI JOIN present p ON p.ticker = s.ticker AND p.d = c.d
)
SELECT ticker, min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days FROM gone GROUP BY ticker, run
"""

NEWS_PRICE_REACTION_SQL = f"""
WITH a AS (
  SELECT _id, upper(regexp_extract(judul, '^([A-Za-z]{{2,5}}):', 1)) || '.JK' AS ticker,
         CAST(timezone('Asia/Jakarta', scraped_at) AS DATE) AS d
  FROM stock_news WHERE regexp_matches(judul, '^[A-Za-z]{{2,5}}:')
), c AS (
  SELECT upper(ticker) AS ticker, {_DAY} AS d, avg("Close") AS v FROM price_bars
  WHERE "Date" IS NOT NULL GROUP BY 1, 2 HAVING avg("Close") IS NOT NULL AND NOT isnan(avg("Close"))
), r AS (
  SELECT a._id, a.ticker, a.d AS article_day, max(c.d) FILTER (WHERE c.d < a.d) AS day_before,
         arg_max(c.v, c.d) FILTER (WHERE c.d < a.d) AS close_before, min(c.d) FILTER (WHERE c.d > a.d) AS day_after,
         arg_min(c.v, c.d) FILTER (WHERE c.d > a.d) AS close_after
  FROM a LEFT JOIN c USING (ticker) GROUP BY 1, 2, 3
)
SELECT *, close_after / NULLIF(close_before, 0) AS ratio FROM r
"""

SERIES_STORE_COMPACTION_SQL = """
WITH flat AS (SELECT ticker, "interval", saved_at, unnest(data) AS e FROM stored_series)
SELECT ticker, "interval", CAST(coalesce(e."Date", e."Month", e."Year") AS DATE) AS period,
       e.Avg_Open, e.Avg_Close, e.Avg_High, e.Avg_Low, e.Avg_Volume, saved_at
FROM flat
"""


def _number(m: str) -> str:
    return f"CASE WHEN regexp_matches(\"{m}\", '{_NUM_RE}') THEN CAST(trim(\"{m}\") AS DOUBLE) END"


FILING_RESTATEMENTS_SQL = (
    "WITH docs AS (SELECT DISTINCT * FROM filings WHERE EntityCode IS NOT NULL), long AS ("
    + " UNION ALL ".join(
        f"SELECT _id, '{m}' AS measure, EntityCode, CurrentPeriodEndDate, loaded_at, {_number(m)} AS v FROM docs" for m in MEASURES
    )
    + """), versions AS (
  SELECT *, lag(_id) OVER w AS previous_id, lag(v) OVER w AS old_value FROM long
  WINDOW w AS (PARTITION BY measure, EntityCode, CurrentPeriodEndDate ORDER BY loaded_at, _id)
)
SELECT _id, measure, EntityCode, CurrentPeriodEndDate, previous_id, old_value, v AS new_value
FROM versions WHERE previous_id IS NOT NULL AND v IS DISTINCT FROM old_value"""
)

FILINGS_PERIOD_TREND_SQL = f"""
WITH newest AS ({FILINGS_LATEST_UPSERT_SQL}),
r AS (
  SELECT EntityCode, CurrentPeriodEndDate, TRY_CAST(CurrentPeriodEndDate AS DATE) AS d,
         {_div(f"coalesce({_number('ProfitLossBeforeIncomeTax')}, 0)", f"coalesce({_number('RevenueFromInsurancePremiums')}, 0)")} AS margin,
         {_div(f"coalesce({_number('Cash')}, 0)", f"coalesce({_number('Assets')}, 0)")} AS cash
  FROM newest WHERE {_ANY}
)
SELECT a.EntityCode, a.CurrentPeriodEndDate, a.margin, a.cash, a.margin - b.margin, a.cash - b.cash
FROM r a LEFT JOIN r b ON b.EntityCode = a.EntityCode AND b.d = CAST(date_trunc('quarter', a.d) AS DATE) - 1
"""

_PANEL = (
    _ADJUSTED
    + f""", months AS (
  SELECT ticker, CAST(date_trunc('month', "day") AS DATE) AS m, arg_max(c, "day") AS close FROM closes GROUP BY 1, 2
), docs AS (
  SELECT EntityCode || '.JK' AS ticker, CurrentPeriodEndDate, _id, loaded_at, {_div(_PBT, _REV)} AS ProfitMargin,
         {_div('"Cash"', '"Assets"')} AS CashToAssetRatio, CASE WHEN {_PBT} > 0 THEN 'Untung' ELSE 'Rugi' END AS IsProfitable
  FROM (SELECT _id, loaded_at, EntityCode, CurrentPeriodEndDate, {", ".join(map(_clean, MEASURES))} FROM filings WHERE {_ANY})
), known AS (
  SELECT m.ticker, m.m, d.* EXCLUDE (ticker)
  FROM months m JOIN docs d ON d.ticker = m.ticker AND CAST(timezone('Asia/Jakarta', d.loaded_at) AS DATE) < m.m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.ticker, m.m ORDER BY CurrentPeriodEndDate DESC NULLS LAST, loaded_at DESC, _id DESC) = 1
), panel AS (
  SELECT a.ticker, a.m AS "month", a.close, b.close / a.close AS growth, _id, CurrentPeriodEndDate, ProfitMargin, CashToAssetRatio, IsProfitable
  FROM months a LEFT JOIN months b ON b.ticker = a.ticker AND b.m = a.m + INTERVAL 1 MONTH
  LEFT JOIN known k ON k.ticker = a.ticker AND k.m = a.m
)
"""
)

POINT_IN_TIME_PANEL_SQL = _PANEL + "SELECT * FROM panel"

PROFIT_LABEL_BACKTEST_SQL = (
    _PANEL
    + """, portfolios AS (
  SELECT "month", IsProfitable, count(*) AS tickers, avg(growth) AS growth
  FROM panel WHERE growth IS NOT NULL AND IsProfitable IS NOT NULL GROUP BY 1, 2
)
SELECT *, product(growth) OVER (PARTITION BY IsProfitable ORDER BY "month") AS value FROM portfolios"""
)

_PERIODS = {"daily": _DAY, "monthly": f"date_trunc('month', {_DAY})", "yearly": f"date_trunc('year', {_DAY})"}
_UNEQUAL = " OR ".join(
    f"(s.{c} IS DISTINCT FROM e.{c} AND NOT coalesce(abs(s.{c} - e.{c}) <= 1e-9 * greatest(abs(s.{c}), abs(e.{c})) "
    f"AND NOT isnan(s.{c}) AND NOT isnan(e.{c}), false))"
    for c in AVG_COLUMNS
)
SERIES_STORE_AUDIT_SQL = (
    _LATEST_ROWS
    + ", expected AS ("
    + " UNION ALL ".join(
        f"""SELECT upper(ticker) AS ticker, '{name}' AS "interval", CAST({period} AS DATE) AS period, {_MEANS} FROM price_bars
            WHERE {_DAY} > DATE '2019-12-30' AND {_DAY} <= DATE '2024-12-30' GROUP BY 1, 3"""
        for name, period in _PERIODS.items()
    )
    + f"""), periods AS (
  SELECT coalesce(s.ticker, e.ticker) AS ticker, coalesce(s."interval", e."interval") AS "interval", coalesce(s.period, e.period) AS period,
         bool_or(s.period IS NOT NULL) AS h, bool_or(e.period IS NOT NULL) AS x,
         bool_or(s.period IS NOT NULL AND e.period IS NOT NULL AND ({_UNEQUAL})) AS w
  FROM (SELECT * FROM store WHERE period IS NOT NULL) s
  FULL JOIN expected e ON e.ticker = s.ticker AND e."interval" = s."interval" AND e.period = s.period GROUP BY 1, 2, 3
), counts AS (
  SELECT ticker, "interval", count(*) FILTER (WHERE x) AS x, count(*) FILTER (WHERE h) AS h, count(*) FILTER (WHERE NOT h) AS missing,
         count(*) FILTER (WHERE NOT x) AS surplus, count(*) FILTER (WHERE w) AS wrong
  FROM periods GROUP BY 1, 2
)
SELECT coalesce(c.ticker, l.ticker), coalesce(c."interval", l."interval"), l.saved_at, coalesce(x, 0), coalesce(h, 0), coalesce(missing, 0),
       coalesce(surplus, 0), coalesce(wrong, 0)
FROM counts c FULL JOIN latest l ON l.ticker = c.ticker AND l."interval" = c."interval\""""
)

_WORDS = "' ' || trim(regexp_replace({0}, '[^A-Za-z0-9]+', ' ', 'g')) || ' '"
NEWS_COMPANY_LINKS_SQL = f"""
WITH articles AS (
  SELECT 'stock' AS feed, * FROM stock_news UNION ALL SELECT 'market', * FROM market_news
), texts AS (
  SELECT feed, _id, coalesce(judul, '') AS title, {_WORDS.format("coalesce(judul, '')")} AS a, {_WORDS.format("coalesce(konten, '')")} AS b FROM articles
), companies AS (
  SELECT DISTINCT EntityCode, {_WORDS.format("EntityName")} AS name FROM filings WHERE regexp_full_match(EntityCode, '[A-Za-z]{{2,5}}')
), found AS (
  SELECT feed, _id, EntityCode,
         bool_or(contains(a, ' ' || EntityCode || ' ') OR contains(b, ' ' || EntityCode || ' ')
                 OR starts_with(lower(title), lower(EntityCode) || ':')) AS by_code,
         coalesce(bool_or(trim(name) LIKE '% %' AND (contains(lower(a), lower(name)) OR contains(lower(b), lower(name)))), false) AS by_name
  FROM texts, companies GROUP BY 1, 2, 3
)
SELECT * FROM found WHERE by_code OR by_name
"""

STATEMENTS: dict[str, str] = {
    "daily_rollup": DAILY_ROLLUP_SQL,
    "monthly_rollup": MONTHLY_ROLLUP_SQL,
    "yearly_rollup": YEARLY_ROLLUP_SQL,
    "select_price_history": SELECT_PRICE_HISTORY_SQL,
    "series_lookup_batch": SERIES_LOOKUP_BATCH_SQL,
    "all_series_by_interval": ALL_SERIES_BY_INTERVAL_SQL,
    "open_close_chart_series": OPEN_CLOSE_CHART_SERIES_SQL,
    "available_tickers": AVAILABLE_TICKERS_SQL,
    "series_key_normalize": SERIES_KEY_NORMALIZE_SQL,
    "request_hit_rate": REQUEST_HIT_RATE_SQL,
    "stale_series_report": STALE_SERIES_REPORT_SQL,
    "refresh_request_report": REFRESH_REQUEST_REPORT_SQL,
    "price_bars_upsert": PRICE_BARS_UPSERT_SQL,
    "price_bars_ingest": PRICE_BARS_INGEST_SQL,
    "price_bars_preview": PRICE_BARS_PREVIEW_SQL,
    "late_bar_rollup_merge": LATE_BAR_ROLLUP_MERGE_SQL,
    "bars_stream_daily_rollup": BARS_STREAM_DAILY_ROLLUP_SQL,
    "filings_enrich_append": FILINGS_ENRICH_APPEND_SQL,
    "filings_stream_enrich": FILINGS_ENRICH_APPEND_SQL,
    "count_by_profitability": COUNT_BY_PROFITABILITY_SQL,
    "low_cash_filings": LOW_CASH_FILINGS_SQL,
    "profitability_ratio_report": PROFITABILITY_RATIO_REPORT_SQL,
    "ratio_scatter": RATIO_SCATTER_SQL,
    "filing_measure_rejects": FILING_MEASURE_REJECTS_SQL,
    "filings_latest_upsert": FILINGS_LATEST_UPSERT_SQL,
    "ratio_correlation": RATIO_CORRELATION_SQL,
    "log_margin_histogram": LOG_MARGIN_HISTOGRAM_SQL,
    "cash_ratio_histogram": CASH_RATIO_HISTOGRAM_SQL,
    "margin_box_stats": MARGIN_BOX_STATS_SQL,
    "entity_yearly_profile": ENTITY_YEARLY_PROFILE_SQL,
    "ticker_news_coverage": TICKER_NEWS_COVERAGE_SQL,
    "count_processed_news": COUNT_PROCESSED_NEWS_SQL,
    "article_from_json": ARTICLE_FROM_JSON_SQL,
    "split_adjusted_bars": SPLIT_ADJUSTED_BARS_SQL,
    "ticker_yearly_risk": TICKER_YEARLY_RISK_SQL,
    "market_index": MARKET_INDEX_SQL,
    "missing_bar_runs": MISSING_BAR_RUNS_SQL,
    "news_price_reaction": NEWS_PRICE_REACTION_SQL,
    "series_store_compaction": SERIES_STORE_COMPACTION_SQL,
    "filing_restatements": FILING_RESTATEMENTS_SQL,
    "filings_period_trend": FILINGS_PERIOD_TREND_SQL,
    "point_in_time_panel": POINT_IN_TIME_PANEL_SQL,
    "profit_label_backtest": PROFIT_LABEL_BACKTEST_SQL,
    "series_store_audit": SERIES_STORE_AUDIT_SQL,
    "news_company_links": NEWS_COMPANY_LINKS_SQL,
}
