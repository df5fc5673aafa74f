"""Each data check catches a fault planted in a fresh copy of the hand-worked book."""

from __future__ import annotations

import datetime as dt

import pytest

from policyframe.plans import queries as q
from policyframe.sources.schemas import RAW_SCHEMAS
from tests.book import AS_OF, d, rows, ts, write_book


def planted(spark, tmp_path, change) -> str:
    tables = rows()
    change(tables)
    return write_book(spark, str(tmp_path), tables)


def replace_row(tables: dict, table: str, key: str, **fields) -> None:
    """Change named fields of the row of ``table`` whose first column is ``key``."""
    names = RAW_SCHEMAS[table].fieldNames()
    tables[table] = [
        tuple({**dict(zip(names, row)), **fields}[n] for n in names) if row[0] == key else row
        for row in tables[table]
    ]


def test_not_null_on_insureds(spark, tmp_path):
    book = planted(spark, tmp_path, lambda t: replace_row(t, "insureds", "I2", region=None))
    counts = {(r.relation, r.column_name): r.null_rows for r in q.check_not_null(spark, book).collect()}
    assert counts[("stage_insureds", "region")] == 1
    assert len(counts) == 36


def test_unique_on_claims(spark, tmp_path):
    def change(t):
        first = t["claims"][0]
        t["claims"] += [first, first, (None,) + first[1:], (None,) + first[1:]]

    book = planted(spark, tmp_path, change)
    found = [(r.relation, r.value, r.occurrences) for r in q.check_unique(spark, book).collect()]
    assert found == [("stage_claims", "CLM1", 3)]


def test_accepted_values_on_policies(spark, tmp_path):
    def change(t):
        replace_row(t, "policies", "P1", status="Active")
        replace_row(t, "policies", "P2", status="Active")
        replace_row(t, "policies", "P3", status=None)

    book = planted(spark, tmp_path, change)
    found = [(r.relation, r.value, r.occurrences) for r in q.check_accepted_values(spark, book).collect()]
    assert found == [("stage_policies", "Active", 2)]


def test_unique_combination_on_coverages(spark, tmp_path):
    book = planted(spark, tmp_path, lambda t: t["coverages"].append(("P1", "COV01", "COV01", 99000, 0)))
    found = [tuple(r) for r in q.check_unique_combination(spark, book).collect()]
    assert found == [("P1", "COV01", 2)]


def test_relationships_on_claims(spark, tmp_path):
    def change(t):
        t["claims"].append(("CLM8", "P99", 10.0, d("2024-02-01"), "general", "paid"))
        t["claims"].append(("CLM9", None, 10.0, d("2024-02-01"), "general", "paid"))

    book = planted(spark, tmp_path, change)
    found = [tuple(r) for r in q.check_relationships(spark, book).collect()]
    assert found == [("stage_claims", "CLM8", "P99")]


def test_end_after_start_on_periods(spark, tmp_path):
    book = planted(
        spark, tmp_path,
        lambda t: t["policy_status_history"].append(("P2", "pending", d("2024-01-01"), None, ts("2023-12-31"))),
    )
    found = [(r.relation, r.policy_id, r.policy_status, str(r.end_date))
             for r in q.check_end_after_start(spark, book).collect()]
    assert found == [("status_periods", "P2", "pending", "2023-12-31")]


def test_expiry_after_effective(spark, tmp_path):
    def change(t):
        replace_row(t, "policies", "P1", expiry_date=d("2024-01-14"))
        replace_row(t, "policies", "P2", expiry_date=d("2024-01-01"))

    book = planted(spark, tmp_path, change)
    assert [r.policy_id for r in q.check_expiry_after_effective(spark, book).collect()] == ["P1"]


def test_updated_after_effective(spark, tmp_path):
    book = planted(spark, tmp_path, lambda t: replace_row(t, "policies", "P1", updated_at=ts("2024-01-14 23:59:59")))
    assert [r.policy_id for r in q.check_updated_after_effective(spark, book).collect()] == ["P1"]


@pytest.mark.parametrize(
    "hours, status", [(24, "pass"), (25, "warn"), (48, "warn"), (49, "error"), (-5, "pass")]
)
def test_freshness(spark, tmp_path, hours, status):
    book = write_book(spark, str(tmp_path))
    now = dt.datetime(2024, 2, 1) + dt.timedelta(hours=hours)
    row = q.source_freshness(spark, book, now=now).first()
    assert row.status == status
    assert row.age_hours == pytest.approx(hours)


def test_freshness_of_empty_source(spark, tmp_path):
    tables = rows()
    tables["policies"] = []
    book = write_book(spark, str(tmp_path), tables)
    row = q.source_freshness(spark, book, now=dt.datetime(2024, 2, 1)).first()
    assert row.max_loaded_at is None and row.age_hours is None and row.status == "error"


@pytest.mark.parametrize("reverse", [False, True])
def test_newest_status_ignores_input_order(spark, tmp_path, reverse):
    def change(t):
        # A correction recorded at the same moment as the original change, but starting later.
        t["policy_status_history"].append(("P2", "cancelled", d("2024-06-01"), None, ts("2024-01-01")))
        if reverse:
            t["policy_status_history"].reverse()

    book = planted(spark, tmp_path, change)
    latest = {r.policy_id: r.policy_status for r in q.latest_status(spark, book).collect()}
    assert latest["P2"] == "cancelled"


def test_ages_use_calendar_years(spark, tmp_path):
    book = write_book(spark, str(tmp_path))
    bands = {r.policy_id: r.insured_age_group for r in q.active_portfolio(spark, book, AS_OF).collect()}
    # Born 1995-12-31: 29 completed years on 2025-01-01, but 30 calendar-year boundaries.
    assert bands["P1"] == "30-39"
    assert bands["P6"] == "0-19"
