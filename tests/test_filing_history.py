"""What amendments changed, and ratios from quarter to quarter."""

from __future__ import annotations

import datetime as dt

import pytest

from bursa import schemas
from bursa.operators import filing_history


def _filings(spark, rows):
    """Rows of (_id, issuer, period, day of loading, measures)."""
    names = schemas.FILINGS.fieldNames()
    full = []
    for ident, code, period, day, measures in rows:
        known = {"_id": ident, "EntityCode": code, "CurrentPeriodEndDate": period, "loaded_at": dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)}
        full.append(tuple((known | measures).get(n) for n in names))
    return spark.createDataFrame(full, schemas.FILINGS)


def test_amendments_compare_numbers_with_the_document_before(spark):
    rows = [
        ("1", "A", "2024-03-31", 1, {"Cash": "123", "Assets": "5", "Equity": "n/a"}),
        ("2", "A", "2024-03-31", 2, {"Cash": " 1.23E+02", "Assets": None, "Equity": None}),
        ("2", "A", "2024-03-31", 2, {"Cash": " 1.23E+02", "Assets": None, "Equity": None}),
        ("3", "A", "2024-03-31", 3, {"Cash": "7", "Assets": "5.0"}),
        ("4", "A", "2024-06-30", 3, {"Cash": "8"}),
        ("5", None, "2024-03-31", 4, {"Cash": "9"}),
        ("6", None, "2024-03-31", 5, {"Cash": "1"}),
    ]
    found = sorted(map(tuple, filing_history.restatements(_filings(spark, rows)).collect()))
    key = ("A", "2024-03-31")
    assert found == [("2", "Assets", *key, "1", 5.0, None), ("3", "Assets", *key, "2", None, 5.0), ("3", "Cash", *key, "2", 123.0, 7.0)]


def test_only_the_quarter_before_counts(spark):
    filed = lambda cash: {"Cash": cash, "Assets": "100", "RevenueFromInsurancePremiums": "10", "ProfitLossBeforeIncomeTax": cash}
    rows = [
        ("1", "A", "2023-09-30", 1, filed("10")),
        ("2", "A", "2023-12-31", 1, filed("20")),
        ("3", "A", "2023-12-31", 2, filed("30")),
        ("4", "A", "2024-03-31", 1, filed("50")),
        ("5", "A", "2024-09-30", 1, filed("90")),
        ("6", "A", "2024-02-15", 1, filed("40")),
        ("7", "A", "soon", 1, filed("1")),
        ("8", "A", "2024-06-30", 1, {}),
        ("9", "B", "2024-03-31", 1, filed("2")),
    ]
    found = {(r.EntityCode, r.CurrentPeriodEndDate): r for r in filing_history.quarterly_trend(_filings(spark, rows)).collect()}
    change = {k: r.CashToAssetRatioChange for k, r in found.items()}
    assert change == {
        ("A", "2023-09-30"): None,
        ("A", "2023-12-31"): pytest.approx(0.2),
        ("A", "2024-03-31"): pytest.approx(0.2),
        ("A", "2024-02-15"): pytest.approx(0.1),
        ("A", "2024-09-30"): None,
        ("A", "soon"): None,
        ("B", "2024-03-31"): None,
    }
    assert found[("A", "2024-03-31")].ProfitMarginChange == pytest.approx(2)
