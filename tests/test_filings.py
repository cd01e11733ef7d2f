"""Filing cleaning and indicators on hand-worked documents, and the
statistics against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bursa import schemas
from bursa.operators import filings, profiling
from bursa.plans import filings as filing_jobs


def _filing(spark, **measures):
    row = {c: None for c in schemas.FILINGS.fieldNames()}
    row.update({"_id": "x", "EntityCode": "ABCD", "EntityName": "PT Abcd Tbk", "CurrentPeriodEndDate": "2024-03-31"})
    row.update(measures)
    return spark.createDataFrame([tuple(row[c] for c in schemas.FILINGS.fieldNames())], schemas.FILINGS)


def _one(df):
    rows = df.collect()
    return rows[0] if rows else None


def test_full_case(spark):
    r = _one(
        filings.enrich(
            _filing(
                spark,
                RevenueFromInsurancePremiums="1000",
                ProfitLossBeforeIncomeTax="200",
                NetCashFlowsReceivedFromUsedInOperatingActivities="300",
                NetCashFlowsReceivedFromUsedInInvestingActivities="-100",
                NetCashFlowsReceivedFromUsedInFinancingActivities="50",
                GeneralAndAdministrativeExpenses="80",
                OtherOperatingExpenses="20",
                CommissionIncome="30",
                CommissionExpenses="10",
                Cash="40",
                Assets="2000",
            )
        )
    )
    assert r.TotalNetCashFlow == 250
    assert r.ProfitMargin == pytest.approx(0.2)
    assert r.OperatingCashFlowRatio == pytest.approx(0.3)
    assert r.FinancingDependenceRatio == pytest.approx(0.2)
    assert r.InvestingToOperatingRatio == pytest.approx(-1 / 3)
    assert r.OperatingExpenseRatio == pytest.approx(0.1)
    assert r.NetCommission == 20
    assert r.CashToAssetRatio == pytest.approx(0.02)
    assert r.IsProfitable == "Untung"


def test_missing_denominator_and_junk(spark):
    r = _one(filings.enrich(_filing(spark, ProfitLossBeforeIncomeTax="5")))
    assert r.ProfitMargin == pytest.approx(5e9) and r.OperatingCashFlowRatio == 0
    r = _one(filings.enrich(_filing(spark, Assets="n/a", ProfitLossBeforeIncomeTax="NaN")))
    assert r.Assets == 0 and r.ProfitLossBeforeIncomeTax == 0 and r.IsProfitable == "Rugi"
    assert _one(filings.enrich(_filing(spark))) is None


def test_zero_divisor_gives_null(spark):
    r = _one(filings.enrich(_filing(spark, RevenueFromInsurancePremiums="-1e-9", ProfitLossBeforeIncomeTax="1")))
    assert r.ProfitMargin is None and r.OperatingCashFlowRatio is None and r.OperatingExpenseRatio is None


@pytest.mark.parametrize(
    "text,value",
    [("123", 123.0), ("123.", 123.0), (" 123.0 ", 123.0), ("1.230000E+02", 123.0), ("-5", -5.0), (".5", 0.5), ("+2e3", 2000.0),
     ("n/a", 0.0), ("NaN", 0.0), ("", 0.0), ("-", 0.0), ("(1.234.567)", 0.0), ("1,250,000", 0.0), ("1d", 0.0)],
)
def test_amount_parsing(spark, text, value):
    r = _one(filings.enrich(_filing(spark, Cash=text)))
    assert r.Cash == value


def test_results_same_with_ansi_on_and_off(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for flag in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", flag)
            results.append(sorted(map(tuple, filing_jobs.run_profitability_ratio_report(spark, sf001).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]


def _enriched_pdf(spark, sf001):
    return filing_jobs.enriched_filings(spark, sf001).toPandas()


def test_describe_matches_numpy(spark, sf001):
    pdf = _enriched_pdf(spark, sf001)
    got = {r.column: r for r in filing_jobs.run_describe_ratios(spark, sf001).collect()}
    for c in profiling.RATIO_COLUMNS:
        v = pdf[c].dropna().to_numpy(dtype=float)
        assert got[c]["count"] == len(v)
        assert got[c].mean == pytest.approx(v.mean(), rel=1e-9)
        assert got[c].stddev == pytest.approx(v.std(ddof=1), rel=1e-6)
        assert got[c].min == v.min() and got[c].max == v.max()
    text = {r.column: r for r in filing_jobs.run_describe_filings(spark, sf001).collect()}
    assert text["EntityName"].mean is None and text["EntityName"]["count"] == pdf["EntityName"].notna().sum()
    assert len(text) == 26


def test_box_stats_match_numpy(spark, sf001):
    pdf = _enriched_pdf(spark, sf001)
    for r in filing_jobs.run_margin_box_stats(spark, sf001).collect():
        v = np.sort(pdf.loc[pdf.IsProfitable == r.IsProfitable, "ProfitMargin"].dropna().to_numpy(dtype=float))
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        assert r.n == len(v)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), rel=1e-12)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.outliers == ((v < lo) | (v > hi)).sum()


def test_exact_quantiles_with_many_ties(spark):
    from bursa.operators.quantiles import exact_quantiles

    vals = [0.0] * 500 + [float(i) for i in range(300)] + [None] * 10
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 1.0)], "g string, v double")
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "g", "v", [0.1, 0.25, 0.5, 0.9, 1.0], buckets=16).collect()}
    v = np.array([x for x in vals if x is not None])
    for p in (0.1, 0.25, 0.5, 0.9, 1.0):
        assert got[("g", p)] == pytest.approx(np.quantile(v, p))
        assert got[("h", p)] == 1.0


def test_exact_quantiles_with_tiny_passes(spark):
    """Cut into two ranges a pass; zeros of both signs, infinities and NaN."""
    from bursa.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=400) * 10.0 ** rng.integers(-20, 20, 400), [0.0, -0.0] * 30, [np.inf, -np.inf]])
    rows = [("g", float(v)) for v in values] + [(None, v) for v in (1.0, 3.0, float("nan"))]
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.p): (r.n, r.value) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", probs, buckets=2).collect()}
    for p in probs:
        assert got["g", p] == (462, pytest.approx(np.quantile(values, p) if 0 < p < 1 else (-np.inf, np.inf)[int(p)]))
    assert got[None, 0.25] == (3, 2.0) and got[None, 0.5] == (3, 3.0) and math.isnan(got[None, 1.0][1])
    assert exact_quantiles(spark.createDataFrame([], "g string, v double"), "g", "v", probs).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf001):
    pdf = _enriched_pdf(spark, sf001)
    rows = filing_jobs.run_margin_quantiles_approx(spark, sf001).collect()
    for label in pdf.IsProfitable.unique():
        v = np.sort(pdf.loc[pdf.IsProfitable == label, "ProfitMargin"].dropna().to_numpy(dtype=float))
        n = len(v)
        mine = sorted((r.p, r.value) for r in rows if r.IsProfitable == label)
        assert [p for p, _ in mine] == [0.1, 0.25, 0.5, 0.75, 0.9]
        assert all(a[1] <= b[1] for a, b in zip(mine, mine[1:]))
        for p, value in mine:
            lo = v[max(1, math.ceil((p - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((p + 0.01) * n)) - 1]
            assert lo <= value <= hi and value in v


def test_density_matches_direct_sum(spark, sf001):
    pdf = _enriched_pdf(spark, sf001)
    got = filing_jobs.run_ratio_density(spark, sf001).toPandas()
    for (col, label), part in got.groupby(["column", "label"]):
        x = pdf.loc[pdf.IsProfitable == label, col].dropna().to_numpy(dtype=float)
        total = pdf[col].notna().sum()
        n, s = len(x), x.std(ddof=1)
        h = s * n ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / math.sqrt(2 * math.pi) / (total * h)
        part = part.sort_values("idx")
        assert len(part) == 200
        np.testing.assert_allclose(part.x.to_numpy(), grid, rtol=1e-9)
        np.testing.assert_allclose(part.density.to_numpy(), dens, rtol=1e-6, atol=1e-300)


def test_pairs_give_six_rows_per_filing(spark, sf001):
    n = filing_jobs.enriched_filings(spark, sf001).count()
    pairs = filing_jobs.run_ratio_pairs(spark, sf001)
    assert pairs.count() == 6 * n
    assert pairs.where(F.col("x_name") == F.col("y_name")).count() == 0


def test_histogram_counts_add_up(spark, sf001):
    hist = filing_jobs.run_log_margin_histogram(spark, sf001).collect()
    e = filing_jobs.enriched_filings(spark, sf001)
    usable = e.where(F.col("ProfitMargin") > -1).where(~F.isnan(F.log(F.col("ProfitMargin") + 1))).count()
    assert sum(r["count"] for r in hist) == usable and len(hist) == 20


def test_raw_documents_keep_explicit_null_measures(spark):
    # Made-up raw filing documents.
    docs = spark.createDataFrame(
        [('{"EntityCode": "A", "Assets": null}',), ('{"EntityCode": "B"}',), ('{"Cash": "n/a"}',), ("not json",)],
        "value string",
    )
    kept = [r.value for r in filings.filter_raw_documents(docs).collect()]
    assert kept == ['{"EntityCode": "A", "Assets": null}', '{"Cash": "n/a"}']


def test_box_stats_of_no_rows(spark):
    from bursa.operators.profiling import box_stats

    assert box_stats(spark.createDataFrame([], "IsProfitable string, ProfitMargin double")).count() == 0


def test_raw_documents_keep_null_measures(spark):
    # Made-up documents: numbers as numbers or text, null and broken ones.
    texts = [
        '{"EntityCode": "A", "Cash": "123.", "Assets": 246.0, "ProfitLossBeforeIncomeTax": 5}',
        '{"EntityCode": "B", "Cash": null}',
        '{"EntityCode": "C", "Cash": "n/a",\n "Equity": {"x": 1}}',
        '{"EntityCode": "D"}',
        '{"EntityCode": "E", "Cash": 1',
        "[1]",
        '{"EntityCode": "F", "Cash": 1} and more',
        '{"EntityCode": "G", "Cash": 1} {"Cash": 2}',
        '{"EntityCode": "H", "Cash": 1}]',
        '{"EntityCode": "I", "Cash": 1}}',
        "{'EntityCode': 'J', 'Cash': 1}",
        None,
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "document string")
    got = {r.EntityCode: (r.Cash, r.Assets, r.Equity, r.IsProfitable) for r in filings.enrich_documents(docs, "document").collect()}
    assert got == {"A": (123.0, 246.0, 0.0, "Untung"), "B": (0.0, 0.0, 0.0, "Rugi"), "C": (0.0, 0.0, 0.0, "Rugi")}


def test_jobs_append_to_and_overwrite_a_standing_store(spark, tiny):
    import tempfile

    from bursa.plans import filings as filing_jobs
    from bursa.plans import news as news_jobs

    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = filing_jobs.run_filings_enrich_append(spark, tiny, f"{store}/filings").count()
    assert filing_jobs.run_filings_enrich_append(spark, tiny, f"{store}/filings").count() == 2 * once > 0
    counts = [news_jobs.summarize_feed(spark, tiny, "stock_news", f"{store}/news").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0


def test_filings_without_a_period_survive_later_batches(spark, tmp_path):
    table = str(tmp_path / "current")
    for code in ("A", "B", "C"):
        batch = _filing(spark, EntityCode=code, CurrentPeriodEndDate="", _id=code).withColumn("loaded_at", F.current_timestamp())
        filing_jobs.upsert_latest_filings(spark, batch, table)
    assert sorted((r.EntityCode, r.CurrentPeriodEndDate) for r in spark.read.parquet(table).collect()) == [("A", ""), ("B", ""), ("C", "")]
