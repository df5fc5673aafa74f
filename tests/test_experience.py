"""Lapses, money outside cover and premium adequacy on small made-up books."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from policyframe.operators import adequacy, experience
from policyframe.operators.history import periods_on_days, status_as_of, status_periods
from policyframe.operators.portfolio import SEGMENT_COLUMNS
from tests.book import d, ts

HISTORY = "policy_id string, status string, start_date date, end_date date, updated_at timestamp_ntz"
POLICIES = "policy_id string, product_id string"
LAST = d("2024-12-31")


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        # Lapses for 20 days in its second month, then for good in June.
        ("P1", "active", d("2024-01-10"), None, ts("2024-01-10")),
        ("P1", "Canceled ", d("2024-02-11"), None, ts("2024-02-11")),
        ("P1", "ACTIVE", d("2024-03-02"), None, ts("2024-03-02")),
        ("P1", None, d("2024-06-01"), None, ts("2024-06-01")),
        # Two active stretches in a row, then expiry, which is no lapse.
        ("P2", "active", d("2024-01-01"), None, ts("2024-01-01")),
        ("P2", "active", d("2024-01-20"), None, ts("2024-01-20")),
        ("P2", "expired", d("2024-02-01"), None, ts("2024-02-01")),
        # Cancelled after the last day; an undated change; a change replaced on its own day.
        ("P3", "pending", d("2024-11-30"), None, ts("2024-11-30")),
        ("P3", "active", d("2024-11-30"), None, ts("2024-12-01")),
        ("P3", "cancelled", d("2025-01-01"), None, ts("2025-01-01")),
        ("P3", "expired", None, None, ts("2025-01-02")),
        ("P9", "active", d("2024-01-01"), None, ts("2024-01-01")),
    ]
    return spark.createDataFrame(rows, HISTORY)


@pytest.fixture(scope="module")
def policies(spark):
    # P3 has two products, one of them unknown; P9 has no row.
    rows = [("P1", "A"), ("P1", "A"), ("P2", "A"), ("P3", "B"), ("P3", None)]
    return spark.createDataFrame(rows, POLICIES)


def test_lapses_and_reinstatements(history, policies):
    got = {(r.product_id, r.duration): tuple(r)[2:] for r in experience.lapse_reinstatement(history, policies, LAST).collect()}
    assert got == {
        ("A", 0): (2, 0, 0, 0.0, None),
        ("A", 1): (1, 1, 1, 1.0, 20.0),
        ("A", 2): (1, 0, 0, 0.0, None),
        ("A", 3): (1, 0, 0, 0.0, None),
        ("A", 4): (1, 1, 0, 1.0, None),
        ("B", 0): (1, 0, 0, 0.0, None), ("B", 1): (1, 0, 0, 0.0, None),
        (None, 0): (1, 0, 0, 0.0, None), (None, 1): (1, 0, 0, 0.0, None),
    }


def test_periods_on_days_agree_with_the_periods(spark, history):
    days = [d("2023-12-31") + dt.timedelta(days=n) for n in range(0, 400, 7)]
    asked = spark.createDataFrame(list(itertools.product(["P1", "P2", "P3", "P4", None], days)), "policy_id string, day date")
    found = {(r.policy_id, r.day): (r.policy_status, r.start_date, r.end_date) for r in periods_on_days(history, asked).collect()}
    assert len(found) == asked.count()
    periods = status_periods(history).cache()
    for day in days[::8]:
        holding = {r.policy_id: (r.policy_status, r.start_date, r.end_date) for r in status_as_of(periods, day).collect()}
        assert all(found[p, day] == holding.get(p, (None, None, None)) for p in ("P1", "P2", "P3", "P4", None))


def test_money_by_status_on_its_day(spark, history, policies):
    premiums = spark.createDataFrame(
        [("M1", "P1", 10, d("2024-01-09")), ("M2", "P1", 20, d("2024-01-10")), ("M3", "P1", None, d("2024-02-20")), ("M3", "P1", None, d("2024-02-20")),
         ("M4", "P3", 30, d("2024-12-05")), ("M5", "P8", 40, d("2024-01-01")), ("M6", None, 50, None)],
        "premium_id string, policy_id string, amount bigint, payment_date date",
    )
    claims = spark.createDataFrame([("C1", "P2", 5.5, d("2024-02-01"))], "claim_id string, policy_id string, claim_amount double, claim_date date")
    money = experience.money_rows(premiums, claims)
    statuses = experience.statuses_on_money_days(money, history)
    outside = sorted((r.money_id, r.status_on_day) for r in experience.money_outside_cover(money, statuses).collect())
    assert outside == [("C1", "expired"), ("M1", None), ("M3", "cancelled"), ("M3", "cancelled"), ("M5", None), ("M6", None)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in experience.contract_boundary_totals(money, statuses, policies).collect()}
    assert got == {
        ("premium", "A", 2024, None): (1, 10.0), ("premium", "A", 2024, "active"): (1, 20.0), ("premium", "A", 2024, "cancelled"): (2, 0.0),
        ("premium", "B", 2024, "active"): (1, 30.0), ("premium", None, 2024, "active"): (1, 30.0),
        ("premium", None, 2024, None): (1, 40.0), ("premium", None, None, None): (1, 50.0), ("claim", "A", 2024, "expired"): (1, 5.5),
    }


def test_expected_claims_match_iterative_fitting(spark):
    rng = random.Random(6)
    rows = []
    for segment in itertools.product(["A", "B", "C"], ["F", "M", None, ""], ["North", "South", None], ["20-29", "60+"]):
        if rng.random() < 0.8:
            # Product C never has a claim.
            rows.append((*segment, rng.randint(1, 5000), 0.0 if segment[0] == "C" else rng.choice([0.0, 0.0, 900.0, 12_000.0])))
    rows.append(("D", "F", "North", "60+", 100, -5.0))
    schema = ", ".join(f"{c} string" for c in SEGMENT_COLUMNS) + ", total_premium bigint, total_claim double"
    expected = [float(row[4]) for row in rows]
    for _ in range(3000):
        for key in range(4):
            for value in {row[key] for row in rows}:
                own = [i for i, row in enumerate(rows) if row[key] == value]
                now, wanted = sum(expected[i] for i in own), sum(max(rows[i][5], 0) for i in own)
                for i in own:
                    expected[i] *= wanted / now if now else 0
    got = {tuple(r)[:4]: r for r in adequacy.premium_adequacy(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    for row, claim in zip(rows, expected):
        found = got[row[:4]]
        assert found.expected_claim == pytest.approx(claim, rel=1e-5, abs=1e-3)
        assert found.expected_loss_ratio == pytest.approx(found.expected_claim / row[4])


def test_segments_without_premium_are_left_out(spark):
    schema = ", ".join(f"{c} string" for c in SEGMENT_COLUMNS) + ", total_premium bigint, total_claim double"
    rows = [("A", "F", None, "60+", 100, 5.0), ("A", "F", None, "60+", None, 7.0), ("A", "M", None, "60+", 0, 7.0), ("B", "M", None, "60+", None, 1.0)]
    segments = adequacy.segment_totals(spark.createDataFrame(rows, schema))
    assert [tuple(r)[4:] for r in segments.collect()] == [(100, 12.0)]
    assert adequacy.premium_adequacy(segments.where("total_premium < 0")).count() == 0


def test_cover_lost_and_regained_within_one_month(spark):
    changes = [("active", "2024-01-01"), ("cancelled", "2024-01-05"), ("active", "2024-01-10"), ("cancelled", "2024-02-12")]
    history = spark.createDataFrame([("P1", status, d(day), None, ts(day)) for status, day in changes], HISTORY)
    found = experience.lapse_reinstatement(history, spark.createDataFrame([("P1", "A")], POLICIES), LAST).collect()
    assert {tuple(row) for row in found} == {("A", 0, 1, 1, 1, 1.0, 5.0), ("A", 1, 1, 1, 0, 1.0, None)}


def test_sums_per_day_meet_the_statuses_without_another_shuffle(spark, history, policies):
    premiums = spark.createDataFrame([("A", "P1", d("2024-01-10"), 5)], "premium_id string, policy_id string, payment_date date, amount long")
    claims = spark.createDataFrame([("B", "P1", d("2024-01-10"), 2.0)], "claim_id string, policy_id string, claim_date date, claim_amount double")
    money = experience.money_rows(premiums, claims)
    totals = experience.contract_boundary_totals(money, experience.statuses_on_money_days(money, history), policies)
    assert {tuple(row) for row in totals.collect()} == {("premium", "A", 2024, "active", 1, 5.0), ("claim", "A", 2024, "active", 1, 2.0)}
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[flow#\d+, policy_id#\d+, day#", plan)
