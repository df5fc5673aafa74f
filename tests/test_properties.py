"""Properties on generated books: reference SQL agreement, invariants and input-order independence.

The books are made up for the tests: a handful of policies with status
variants, NULLs, exact copies, ties on update times and orphan references.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from policyframe.plans import queries as q
from policyframe.plans import reference_sql as sql
from tests.book import write_book
from tests.compare import assert_same_bag, duckdb_book, spark_bag

STATUSES = ["active", "cancelled", "expired", "pending", "Active", "active ", None]
POLICIES = ["P1", "P2", "P3", "P4", "P5"]
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in (0, 14, 31, 45, 59, 60, 90, 400)]
TIMES = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=h) for d in (0, 31, 60) for h in (0, 9)]


def maybe(strategy, null_share=0.15):
    return st.one_of(strategy, st.none()) if null_share else strategy


history_row = st.tuples(
    st.sampled_from(POLICIES + ["P9"]),
    st.sampled_from(STATUSES),
    maybe(st.sampled_from(DAYS)),
    st.none(),
    maybe(st.sampled_from(TIMES)),
)
premium_row = st.tuples(
    st.sampled_from(POLICIES + ["P9", None]),
    maybe(st.integers(-50, 300)),
    maybe(st.sampled_from(DAYS)),
)
claim_row = st.tuples(
    st.sampled_from(POLICIES + [None]),
    maybe(st.sampled_from([0.0, 12.5, 100.25, 999.0])),
    maybe(st.sampled_from(DAYS)),
)


@st.composite
def books(draw):
    history = draw(st.lists(history_row, min_size=1, max_size=14))
    # Exact copies of some change rows.
    history += draw(st.lists(st.sampled_from(history), max_size=3))
    premiums = [
        (f"PMT{i}", p, a, d, "card", d.year if d else None)
        for i, (p, a, d) in enumerate(draw(st.lists(premium_row, max_size=14)))
    ]
    claims = [
        (f"CLM{i}", p, a, d, "general", "paid") for i, (p, a, d) in enumerate(draw(st.lists(claim_row, max_size=8)))
    ]
    policies = [
        ("P1", "I1", "PRD01", "active", dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.datetime(2024, 1, 1)),
        ("P2", "I2", "PRD01", "active", dt.date(2024, 1, 15), dt.date(2025, 1, 14), dt.datetime(2024, 1, 15)),
        ("P3", "I2", "PRD02", None, dt.date(2024, 2, 1), None, None),
        ("P4", "I404", "PRD02", "cancelled", dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.datetime(2024, 3, 1)),
        ("P4", "I404", "PRD02", "cancelled", dt.date(2024, 1, 1), dt.date(2024, 12, 31), dt.datetime(2024, 3, 1)),
        ("P5", None, "PRD01", "active", None, dt.date(2025, 1, 1), dt.datetime(2024, 2, 1)),
    ]
    insureds = [
        ("I1", "One", "F", dt.date(1990, 12, 31), "North"),
        ("I2", "Two", "", dt.date(1960, 1, 1), None),
        ("I2", "Two again", "M", None, "South"),
    ]
    coverages = [("P1", "COV01", "Life", 10000, 0), ("P1", "COV01", "Life", 20000, 0), ("P2", None, None, None, None)]
    products = [("PRD01", "Term", "Y"), ("PRD02", "Dental ", None)]
    return {
        "products": products,
        "insureds": insureds,
        "policies": policies,
        "policy_status_history": history,
        "coverages": coverages,
        "premiums": premiums,
        "claims": claims,
    }


CHECKED = [
    "latest_status", "status_periods", "status_transitions", "portfolio_summary", "status_timeline",
    "policy_month_totals", "kpi_reconciliation", "billing_calendar", "coverage_summary",
]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(book=books(), seed=st.integers(0, 1000))
def test_generated_books_match_reference_and_ignore_row_order(spark, tmp_path_factory, book, seed):
    folder = write_book(spark, str(tmp_path_factory.mktemp("gen")), book)
    shuffled = {name: random.Random(seed).sample(rows, len(rows)) for name, rows in book.items()}
    other = write_book(spark, str(tmp_path_factory.mktemp("gen")), shuffled)
    con = duckdb_book(folder)
    for name in CHECKED:
        df = getattr(q, name)(spark, folder)
        # Queries without reference SQL have hand-worked rows elsewhere.
        if hasattr(sql, name.upper()):
            assert_same_bag(df, con, getattr(sql, name.upper()))
        assert spark_bag(df) == spark_bag(getattr(q, name)(spark, other)), name


@pytest.fixture(scope="module")
def sample_folder(test_data):
    return f"{test_data}/sf0.01"


def test_summary_premium_equals_active_premium(spark, sample_folder):
    # Holds when every active policy has at most one portfolio row (no repeated insured ids matched).
    portfolio = q.active_portfolio(spark, sample_folder)
    repeated = portfolio.groupBy("policy_id").count().where("count > 1").count()
    total = q.portfolio_summary(spark, sample_folder).agg(F.sum("total_premium")).first()[0]
    active = q.active_premiums(spark, sample_folder).agg(F.sum("premium_amount")).first()[0]
    if repeated == 0:
        assert total == active
    else:
        assert total >= active
    claims = q.portfolio_summary(spark, sample_folder).agg(F.sum("claim_count")).first()[0]
    if repeated == 0:
        assert claims <= q.active_claims(spark, sample_folder).count()


def test_periods_keep_rows_and_do_not_overlap(spark, sample_folder):
    periods = q.status_periods(spark, sample_folder)
    assert periods.count() == q.stage_status_history(spark, sample_folder).count()
    # A closed period ends before the next start by construction; an open one must be the policy's last.
    last_start = periods.groupBy("policy_id").agg(F.max("start_date").alias("last_start"))
    open_early = (
        periods.where(F.col("end_date").isNull() & F.col("start_date").isNotNull())
        .join(last_start, "policy_id")
        .where(F.col("start_date") < F.col("last_start"))
    )
    assert open_early.count() == 0


def test_timeline_covers_the_activity_calendar(spark, sample_folder):
    timeline = q.status_timeline(spark, sample_folder)
    premiums = q.active_premiums(spark, sample_folder).select(
        "policy_id", F.col("premium_year").alias("year"), F.col("premium_month").alias("month")
    )
    claims = q.active_claims(spark, sample_folder).select(
        "policy_id", F.col("claim_year").alias("year"), F.col("claim_month").alias("month")
    )
    calendar = premiums.unionByName(claims).distinct()
    months = timeline.select("policy_id", "year", "month").distinct()
    assert months.exceptAll(calendar).isEmpty() and calendar.exceptAll(months).isEmpty()
    assert timeline.count() >= calendar.count()
