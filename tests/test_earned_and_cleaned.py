"""Earned premium, contract groups, monthly coverages and cleaning, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from policyframe.operators import cleaning
from policyframe.plans import queries as q
from tests.book import d, rows, ts, write_book

CLOSING = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    return write_book(spark, str(tmp_path_factory.mktemp("book")))


def found(df):
    return {tuple(row) for row in df.collect()}


def test_premium_is_earned_by_day(spark, book):
    earned = q.earned_premium_monthly(spark, book, CLOSING).collect()
    by_policy = {p: {(r.year, r.month): r for r in earned if r.policy_id == p} for p in ("P1", "P4", "P6", "P7")}
    # P1 starts on 15 January: 17 + 29 + 31 days share 200.
    assert {m: r.covered_days for m, r in by_policy["P1"].items()} == {(2024, 1): 17, (2024, 2): 29, (2024, 3): 31}
    assert by_policy["P1"][2024, 1].earned_premium == pytest.approx(200 * 17 / 77)
    # P4 is cancelled in February.
    assert {m: r.earned_premium for m, r in by_policy["P4"].items()} == {(2024, 1): 80.0, (2024, 3): 80.0}
    assert {r.earned_premium for r in by_policy["P6"].values()} == {0.0}
    # P7 paid without ever being covered.
    assert [tuple(r) for r in by_policy["P7"].values()] == [("P7", None, None, 0, 70.0)]
    assert sum(r.earned_premium for r in earned) == pytest.approx(1280)


def test_repeated_and_late_rows_of_earned_premium(spark, tmp_path):
    tables = rows()
    tables["policy_status_history"] = [
        ("P1", "active", d("2024-02-28"), None, ts("2024-02-28")),
        ("P1", "active", d("2024-02-28"), None, ts("2024-02-28")),
        ("P2", "active", d("2024-04-01"), None, ts("2024-04-01")),
        ("P3", "active", None, None, ts("2024-01-01")),
    ]
    tables["premiums"] = [
        ("A", "P1", 30, None, "card", 2024),
        ("B", "P1", 99, d("2024-04-01"), "card", 2024),
        ("C", "P1", None, d("2024-03-31"), "card", 2024),
        ("D", None, 5, d("2024-03-01"), "card", 2024),
        ("E", "P3", 7, d("2024-03-01"), "card", 2024),
    ]
    earned = found(q.earned_premium_monthly(spark, write_book(spark, str(tmp_path), tables), CLOSING))
    assert earned == {
        ("P1", 2024, 2, 2, 30 * 2 / 33), ("P1", 2024, 3, 31, 30 * 31 / 33),
        (None, None, None, 0, 5.0), ("P3", None, None, 0, 7.0),
    }


def test_cohorts_by_earned_premium(spark, book):
    got = {(r.product_id, r.issue_year, r.year): r for r in q.cohort_earned_loss_ratio(spark, book, CLOSING).collect()}
    assert set(got) == {("PRD01", 2024, 2024), ("PRD01", 2024, None), ("PRD02", 2024, 2024)}
    # The claim of 2 April comes after the closing date.
    first, second, undated = got["PRD01", 2024, 2024], got["PRD02", 2024, 2024], got["PRD01", 2024, None]
    assert (first.claim_count, first.total_claim) == (4, 325.0)
    assert first.earned_premium == pytest.approx(500) and first.loss_ratio == pytest.approx(0.65)
    assert (second.claim_count, second.total_claim) == (2, 740.0)
    assert second.earned_premium == pytest.approx(710)
    assert tuple(undated)[3:] == (70.0, 0, 0.0, 0.0)


def test_contract_groups(spark, book):
    assert found(q.contract_groups(spark, book)) == {
        ("PRD01", 2024, "onerous", 2, 300, 1124.0, 1124 / 300),
        ("PRD01", 2024, "profitable", 2, 270, 200.0, 200 / 270),
        ("PRD02", 2024, "onerous", 1, 500, 700.0, 1.4),
        ("PRD02", 2024, "profitable", 2, 210, 40.0, 40 / 210),
    }


def test_coverage_types_in_force(spark, book):
    january = q.coverage_type_monthly(spark, book, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert found(january) == {(2024, 1, "COV01", 4, 4, 90000, 50.0), (2024, 1, "COV02", 1, 1, 20000, 50.0)}


def test_persistency_columns_add_up(spark, tmp_path):
    tables = rows()
    tables["policy_status_history"] += [
        ("P5", "Active", d("2024-05-01"), None, ts("2024-05-01")),
        ("P6", None, d("2024-05-01"), None, ts("2024-05-01")),
    ]
    assert found(q.persistency_by_cohort(spark, write_book(spark, str(tmp_path), tables))) == {
        ("PRD01", 2024, 4, 2, 0, 0, 0, 1, 1, 0.5),
        ("PRD02", 2024, 3, 1, 0, 1, 0, 1, 0, 1 / 3),
    }


def odd_premiums():
    day = d("2024-01-01")
    return [
        ("A", "P1", 1, day, "card", 2024), ("B", "P1", 1, day, "card", 2024),
        ("C", "P1", 1, day, "card", 2024), ("C", "P1", 1, day, "card", 2024), ("C", "P1", 1, day, "card", 2024),
        ("D", "P1", 1, day, "card", 2024), ("D", "P1", 2, day, "card", 2024),
        (None, "P1", 1, day, "card", 2024), (None, "P1", 1, day, "card", 2024), (None, None, None, None, None, None),
        ("", "P1", 1, day, "card", 2024),
    ]


@pytest.mark.parametrize("rows_per_task", [1, 2, 1_000_000])
def test_repeated_hashes_are_found_however_frequent(spark, rows_per_task):
    hashed = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (3,), (None,), (None,)], "_hash long")
    assert sorted(r[0] for r in cleaning.repeated_hashes(hashed, rows_per_task).collect()) == [2, 3]
