"""Active-book models over the hand-worked book, with results worked out by hand.

P1, P2, P4, P5 and P6 are active; P3 is cancelled and P7 has no history.
"""

from __future__ import annotations

import datetime as dt

import pytest

from policyframe.plans import queries as q
from tests.book import AS_OF, d, ts, write_book


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    return write_book(spark, str(tmp_path_factory.mktemp("book")))


EXPECTED = {
    "latest_status": {
        ("P1", "PRD01", "I1", "active", d("2024-01-15"), None, ts("2024-01-15")),
        ("P2", "PRD01", "I2", "active", d("2024-01-01"), None, ts("2024-01-01")),
        ("P3", "PRD02", "I3", "cancelled", d("2024-03-01"), None, ts("2024-03-01")),
        ("P4", "PRD02", "I3", "active", d("2024-03-01"), None, ts("2024-03-01 09:30:00")),
        ("P5", "PRD02", "I9", "active", d("2024-02-01"), None, ts("2024-02-01")),
        ("P6", "PRD01", "I4", "active", d("2024-02-01"), None, ts("2024-02-01")),
    },
    "active_premiums": {
        ("P1", "PRD01", 100, 2024, 1, "card"), ("P1", "PRD01", 50, 2024, 2, "card"),
        ("P2", "PRD01", 300, 2024, 2, "bank"), ("P4", "PRD02", 80, 2024, 1, "card"),
        ("P4", "PRD02", 80, 2024, 3, "card"), ("P5", "PRD02", 50, 2024, 2, "bank"),
        ("P6", "PRD01", 0, 2024, 2, "card"),
    },
    "active_claims": {
        ("P1", "PRD01", 150.0, 2024, 2, "general", "paid"), ("P1", "PRD01", 50.0, 2024, 2, "general", "open"),
        ("P2", "PRD01", 100.0, 2024, 2, "general", "paid"), ("P2", "PRD01", 999.0, 2024, 4, "general", "paid"),
        ("P4", "PRD02", 40.0, 2024, 2, "general", "paid"), ("P6", "PRD01", 25.0, 2024, 2, "general", "paid"),
    },
    "active_coverages": {
        ("P1", "PRD01", "COV01", "COV01", 10000, 0), ("P1", "PRD01", "COV02", "COV02", 20000, 50),
        ("P2", "PRD01", "COV01", "COV01", 10000, 0), ("P4", "PRD02", "COV01", "COV01", 40000, 100),
        ("P5", "PRD02", "COV01", "COV01", 10000, 0), ("P6", "PRD01", None, None, None, None),
    },
    "active_portfolio": {
        ("P1", "PRD01", "I1", "Insured One", "F", "North", "30-39"),
        ("P2", "PRD01", "I2", "Insured Two", "F", "North", "30-39"),
        ("P4", "PRD02", "I3", "Insured Three", "M", "South", "60+"),
        ("P6", "PRD01", "I4", "Insured Four", "Other", "East", "0-19"),
    },
    "coverage_count": {("P1", 2), ("P2", 1), ("P4", 1), ("P5", 1), ("P6", 0)},
    "activity_calendar": {
        ("P1", 2024, 1), ("P1", 2024, 2), ("P2", 2024, 2), ("P2", 2024, 4), ("P4", 2024, 1), ("P4", 2024, 2),
        ("P4", 2024, 3), ("P5", 2024, 2), ("P6", 2024, 2),
    },
    "monthly_premiums": {
        ("P1", 2024, 1, 100), ("P1", 2024, 2, 100), ("P2", 2024, 2, 300), ("P4", 2024, 1, 80),
        ("P4", 2024, 3, 80), ("P5", 2024, 2, 50), ("P6", 2024, 2, 0),
    },
    "monthly_claims": {
        ("P1", 2024, 2, 200.0, 2), ("P2", 2024, 2, 100.0, 1), ("P2", 2024, 4, 999.0, 1), ("P4", 2024, 2, 40.0, 1),
        ("P6", 2024, 2, 25.0, 1),
    },
}


@pytest.mark.parametrize("name", EXPECTED)
def test_model(spark, book, name):
    arguments = (AS_OF,) if name == "active_portfolio" else ()
    rows = [tuple(row) for row in getattr(q, name)(spark, book, *arguments).collect()]
    # P1 pays twice in February, with equal rows.
    assert len(rows) == len(EXPECTED[name]) + (name == "active_premiums")
    assert set(rows) == EXPECTED[name]


def test_policies_that_need_attention(spark, book):
    assert [row.policy_id for row in q.policy_status_mismatch(spark, book).collect()] == ["P3"]
    assert "P2" in {row.policy_id for row in q.active_past_expiry(spark, book).collect()}


def test_yearly_summary(spark, book):
    rows = {(r.product_id, r.insured_gender): r for r in q.portfolio_summary_yearly(spark, book, AS_OF).collect()}
    women = rows[("PRD01", "F")]
    assert (women.year, women.policy_count, women.total_premium, women.total_claim, women.claim_count) == (2024, 2, 500, 300.0, 3)
    assert len(rows) == 4


def test_stored_and_published_results(spark, book):
    for name in ("coverage_summary", "product_dimension", "coverage_dimension", "quality_report"):
        assert getattr(q, name)(spark, book).inputFiles()
    q.portfolio_summary(spark, book, dt.date(2025, 1, 1))
    assert spark.table("portfolio_summary").count() == 6
