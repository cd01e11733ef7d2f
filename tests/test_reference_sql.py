"""Every job that DuckDB can state is compared with its statement at sf0.01
and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from bursa.plans import filings as filing_jobs
from bursa.plans import market as market_jobs
from bursa.plans import news as news_jobs
from bursa.plans import prices as price_jobs
from bursa.plans.reference_sql import STATEMENTS
from bursa.streaming import bars_stream, filings_stream
from tests.compare import assert_same_rows, duck

JOBS = {
    "daily_rollup": price_jobs.run_daily_rollup,
    "monthly_rollup": price_jobs.run_monthly_rollup,
    "yearly_rollup": price_jobs.run_yearly_rollup,
    "select_price_history": price_jobs.run_select_price_history,
    "series_lookup_batch": price_jobs.run_series_lookup_batch,
    "all_series_by_interval": price_jobs.run_all_series_by_interval,
    "open_close_chart_series": price_jobs.run_open_close_chart_series,
    "available_tickers": price_jobs.run_available_tickers,
    "series_key_normalize": price_jobs.run_series_key_normalize,
    "request_hit_rate": price_jobs.run_request_hit_rate,
    "stale_series_report": price_jobs.run_stale_series_report,
    "refresh_request_report": price_jobs.run_refresh_request_report,
    "price_bars_upsert": price_jobs.run_price_bars_upsert,
    "price_bars_ingest": price_jobs.run_price_bars_ingest,
    "price_bars_preview": price_jobs.run_price_bars_preview,
    "late_bar_rollup_merge": price_jobs.run_late_bar_rollup_merge,
    "bars_stream_daily_rollup": bars_stream.run_bars_stream_daily_rollup,
    "filings_enrich_append": filing_jobs.run_filings_enrich_append,
    "filings_stream_enrich": filings_stream.run_filings_stream_enrich,
    "count_by_profitability": filing_jobs.run_count_by_profitability,
    "low_cash_filings": filing_jobs.run_low_cash_filings,
    "profitability_ratio_report": filing_jobs.run_profitability_ratio_report,
    "ratio_scatter": filing_jobs.run_ratio_scatter,
    "filing_measure_rejects": filing_jobs.run_filing_measure_rejects,
    "filings_latest_upsert": filing_jobs.run_filings_latest_upsert,
    "ratio_correlation": filing_jobs.run_ratio_correlation,
    "log_margin_histogram": filing_jobs.run_log_margin_histogram,
    "cash_ratio_histogram": filing_jobs.run_cash_ratio_histogram,
    "margin_box_stats": filing_jobs.run_margin_box_stats,
    "entity_yearly_profile": filing_jobs.run_entity_yearly_profile,
    "ticker_news_coverage": news_jobs.run_ticker_news_coverage,
    "count_processed_news": news_jobs.run_count_processed_news,
    "article_from_json": news_jobs.run_article_from_json,
    "split_adjusted_bars": market_jobs.run_split_adjusted_bars,
    "ticker_yearly_risk": market_jobs.run_ticker_yearly_risk,
    "market_index": market_jobs.run_market_index,
    "missing_bar_runs": market_jobs.run_missing_bar_runs,
    "news_price_reaction": market_jobs.run_news_price_reaction,
    "series_store_compaction": price_jobs.run_series_store_compaction,
    "filing_restatements": filing_jobs.run_filing_restatements,
    "filings_period_trend": filing_jobs.run_filings_period_trend,
    "point_in_time_panel": market_jobs.run_point_in_time_panel,
    "profit_label_backtest": market_jobs.run_profit_label_backtest,
    "series_store_audit": price_jobs.run_series_store_audit,
    "news_company_links": news_jobs.run_news_company_links,
}
ORDERED = {"price_bars_preview", "open_close_chart_series"}
LOOSE = {"ratio_correlation": 1e-6, "margin_box_stats": 1e-9}


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    got = JOBS[name](spark, tables).collect()
    want = duck(tables).execute(STATEMENTS[name]).fetchall()
    assert_same_rows(got, want, rel=LOOSE.get(name, 1e-9), ordered=name in ORDERED)
