"""Physical plans: no cartesian products or Python UDFs, partitioned windows, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from policyframe.plans import queries as q

PLANNED = [
    "latest_status", "status_periods", "active_premiums", "active_portfolio", "portfolio_summary",
    "coverage_summary", "status_timeline", "status_transitions", "policy_month_totals", "kpi_reconciliation",
    "cohort_loss_ratio", "product_year_loss_ratio", "expand_coverage_templates", "billing_calendar",
    "quality_report", "unlinked_references", "duplicate_row_report", "approx_segment_policy_count",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cartesian_product_or_python(spark, folder, name):
    plan = plan_of(getattr(q, name)(spark, folder))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name} plans {forbidden}"
    # Every window is partitioned: an empty partition list would gather all rows in one task.
    assert not re.search(r"Window \[.*?\], \[\], ", plan), f"{name} has an unpartitioned window"


def test_newest_status_is_limited_before_the_shuffle(spark, folder):
    plan = plan_of(q.latest_status(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_premium_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(q.portfolio_summary(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    premium_scans = [s for s in schemas if "payment_date" in s]
    assert premium_scans and all("premium_id" not in s and "payment_method" not in s for s in premium_scans)


def test_status_filter_reaches_the_scan(spark, folder):
    df = q.status_as_of(spark, folder, "2024-06-30")
    assert "PushedFilters" in plan_of(df)


def test_dropped_claims_of_the_reconciliation_meet_a_row_per_policy_and_year(spark, folder):
    plan = q.kpi_reconciliation(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan and "LeftAnti" not in plan


# Queries that keep months as bits of a year until the end, and their groupings by policy and month.
MONTHS_TOLD_APART_LAST = {
    "coverage_units_in_force": 0,
    "coverage_type_monthly": 0,
    "lapse_reinstatement": 0,
    "earned_premium_monthly": 0,
    "cohort_earned_loss_ratio": 0,
    "billing_calendar": 0,
    "missing_premium_months": 0,
    "dropped_claims": 0,
    "monthly_in_force": 0,
}


@pytest.mark.parametrize("name", MONTHS_TOLD_APART_LAST)
def test_no_row_per_policy_and_month_is_held_in_memory(spark, folder, name):
    plan = getattr(q, name)(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    groups = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    by_month = [g for g in groups if "policy_id#" in g and re.search(r"\b(_?month|duration|_groupingexpression)#", g)]
    # Other groupings by an expression are those by year.
    by_month = [g for g in by_month if "issue_year" not in g]
    assert len(by_month) == MONTHS_TOLD_APART_LAST[name], by_month
