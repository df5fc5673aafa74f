"""Models on the hand-worked book against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from policyframe.plans import queries as q
from tests.book import AS_OF, d, rows, write_book

NULL = None


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    return write_book(spark, str(tmp_path_factory.mktemp("book")))


def as_rows(df):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_portfolio_summary(spark, book):
    got = as_rows(q.portfolio_summary(spark, book, AS_OF))
    expected = as_rows(
        spark.createDataFrame(
            [
                ("PRD01", "F", "North", "30-39", 2024, 1, 1, 100, 0.0, 0, 0.0, 0.0, NULL, 100.0, 0.0),
                ("PRD01", "F", "North", "30-39", 2024, 2, 2, 400, 300.0, 3, 0.75, 1.5, 100.0, 200.0, 150.0),
                ("PRD01", "Other", "East", "0-19", 2024, 2, 1, 0, 25.0, 1, NULL, 1.0, 25.0, 0.0, 25.0),
                ("PRD02", "M", "South", "60+", 2024, 1, 1, 80, 0.0, 0, 0.0, 0.0, NULL, 80.0, 0.0),
                ("PRD02", "M", "South", "60+", 2024, 3, 1, 80, 0.0, 0, 0.0, 0.0, NULL, 80.0, 0.0),
                (NULL, NULL, NULL, NULL, 2024, 2, 1, 50, 0.0, 0, 0.0, 0.0, NULL, 50.0, 0.0),
            ],
            q.portfolio_summary(spark, book, AS_OF).schema,
        )
    )
    assert got == expected


def test_status_timeline(spark, book):
    d = dt.date.fromisoformat
    t = dt.datetime.fromisoformat
    got = as_rows(q.status_timeline(spark, book))
    expected = as_rows(
        spark.createDataFrame(
            [
                ("P1", 2024, 1, NULL, NULL, NULL, NULL),
                ("P1", 2024, 2, "active", d("2024-01-15"), NULL, t("2024-01-15")),
                ("P2", 2024, 2, "active", d("2024-01-01"), NULL, t("2024-01-01")),
                ("P2", 2024, 4, "active", d("2024-01-01"), NULL, t("2024-01-01")),
                ("P4", 2024, 1, "active", d("2024-01-01"), d("2024-01-31"), t("2024-01-01")),
                ("P4", 2024, 2, "cancelled", d("2024-02-01"), d("2024-02-29"), t("2024-02-01")),
                ("P4", 2024, 3, "active", d("2024-03-01"), NULL, t("2024-03-01 09:30:00")),
                ("P5", 2024, 2, "active", d("2024-02-01"), NULL, t("2024-02-01")),
                ("P6", 2024, 2, "active", d("2024-02-01"), NULL, t("2024-02-01")),
            ],
            q.status_timeline(spark, book).schema,
        )
    )
    assert got == expected


def test_model_sizes(spark, book):
    latest = q.latest_status(spark, book)
    assert latest.count() == 6
    assert {r.policy_id: r.policy_status for r in latest.collect()} == {
        "P1": "active", "P2": "active", "P3": "cancelled", "P4": "active", "P5": "active", "P6": "active"
    }
    periods = q.status_periods(spark, book)
    assert periods.count() == 9
    closed = sorted((r.policy_id, str(r.end_date)) for r in periods.where("end_date IS NOT NULL").collect())
    assert closed == [("P3", "2024-02-29"), ("P4", "2024-01-31"), ("P4", "2024-02-29")]
    premiums = q.active_premiums(spark, book)
    assert premiums.count() == 8
    assert premiums.agg({"premium_amount": "sum"}).first()[0] == 710
    claims = q.active_claims(spark, book)
    assert claims.count() == 6
    assert claims.agg({"claim_amount": "sum"}).first()[0] == 1364.0
    summary_claims = q.portfolio_summary(spark, book, AS_OF).agg({"total_claim": "sum"}).first()[0]
    assert summary_claims == 325.0
    coverages = q.active_coverages(spark, book)
    assert coverages.count() == 6
    assert coverages.where("policy_id = 'P6' AND coverage_id IS NULL").count() == 1
    portfolio = q.active_portfolio(spark, book, AS_OF)
    assert sorted(r.policy_id for r in portfolio.collect()) == ["P1", "P2", "P4", "P6"]
    summary = q.coverage_summary(spark, book, AS_OF)
    assert summary.count() == 6
    assert summary.where("policy_id = 'P5'").first().product_id is None
    assert q.product_dimension(spark, book).count() == 2
    dims = q.coverage_dimension(spark, book)
    assert dims.count() == 4 and dims.where("coverage_id = 'COV01'").count() == 3


def test_quality_report_on_clean_book(spark, book):
    report = q.quality_report(spark, book, AS_OF)
    assert report.count() == 117
    failing = sorted(
        (r.table_name, r.column_names, r.failures) for r in report.where("status = 'fail'").collect()
    )
    assert failing == [
        ("active_coverages", "coverage_limit", 1),
        ("active_coverages", "coverage_type", 1),
        ("active_coverages", "deductible", 1),
        ("coverage_summary", "coverage_id", 1),
        ("portfolio_summary", "insured_age_group", 1),
        ("portfolio_summary", "insured_gender", 1),
        ("portfolio_summary", "insured_region", 1),
        ("portfolio_summary", "product_id", 1),
    ]


def test_status_transitions_and_flows(spark, book):
    transitions = sorted(
        (r.policy_id, r.from_status, r.to_status, str(r.transition_date))
        for r in q.status_transitions(spark, book).collect()
    )
    assert transitions == [
        ("P3", "active", "cancelled", "2024-03-01"),
        ("P4", "active", "cancelled", "2024-02-01"),
        ("P4", "cancelled", "active", "2024-03-01"),
    ]
    flows = sorted(tuple(r) for r in q.monthly_status_flows(spark, book).collect())
    assert flows == [
        (2024, 2, "active", "cancelled", 1),
        (2024, 3, "active", "cancelled", 1),
        (2024, 3, "cancelled", "active", 1),
    ]


def test_billing_calendar_and_arrears(spark, book):
    calendar = q.billing_calendar(spark, book, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    months = sorted((r.policy_id, r.month) for r in calendar.collect())
    # P3 is active Jan-Feb; P4 is active in Jan and from March, cancelled in Feb.
    assert ("P3", 3) not in months and ("P4", 2) not in months
    assert ("P4", 1) in months and ("P4", 3) in months and ("P1", 1) in months
    missing = sorted(
        (r.policy_id, r.month)
        for r in q.missing_premium_months(spark, book, dt.date(2024, 1, 1), dt.date(2024, 3, 31)).collect()
    )
    assert ("P2", 1) in missing and ("P1", 2) not in missing


def test_dropped_claims_and_reconciliation(spark, book):
    dropped = q.dropped_claims(spark, book).collect()
    # P2 claims in April and P4 in February, months without a payment.
    assert sorted(r.claim_amount for r in dropped) == [40.0, 999.0]
    recon = {(r.year, r.month): r for r in q.kpi_reconciliation(spark, book, AS_OF).collect()}
    total_in = sum(r.claim_in for r in recon.values())
    total_out = sum(r.claim_reported + r.claim_dropped for r in recon.values())
    assert total_in == total_out == 1364.0
    assert sum(r.premium_in for r in recon.values()) == sum(r.premium_reported for r in recon.values()) == 710


def test_reconciliation_of_undated_and_empty_money(spark, tmp_path):
    tables = rows()
    tables["policies"].append(tables["policies"][0])  # P1 counts twice
    tables["premiums"] = [("A", "P1", None, d("2024-01-20"), "card", 2024), ("B", "P1", 3, None, "card", 2024)]
    tables["claims"] = [
        ("C", "P1", 10.0, d("2024-01-07"), "general", "paid"), ("D", "P1", 5.0, None, "general", "paid"),
        ("E", "P1", None, d("2024-02-07"), "general", "paid"), ("F", "P1", 7.0, d("2024-03-07"), "general", "paid"),
        ("G", None, 9.0, d("2024-03-07"), "general", "paid"),
    ]
    found = q.kpi_reconciliation(spark, write_book(spark, str(tmp_path), tables), AS_OF).collect()
    assert {(r.year, r.month): (r.premium_in, r.claim_in, r.claim_dropped) for r in found} == {
        (2024, 1): (0, 20.0, 0.0), (None, None): (6, 10.0, 10.0), (2024, 2): (0, 0.0, 0.0), (2024, 3): (0, 14.0, 14.0),
    }
