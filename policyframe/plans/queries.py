"""Runnable queries over a book folder.

Each function takes a ``SparkSession`` and the folder that holds the seven
raw tables (``<table>.parquet``), plus optional parameters with defaults,
and returns a lazy DataFrame.  They read the raw tables with declared
schemas and compose the library's models; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyframe.operators import adequacy, billing, experience, history, marts, portfolio, quality, reports
from policyframe.plans.models import build_models
from policyframe.session import workspace
from policyframe.sources.book import read_book
from policyframe.sources.tables import publish_view, read_table, write_table


def _models(spark: SparkSession, root: str, as_of=None):
    return build_models(read_book(spark, root), as_of)


# Staging models


def stage_policies(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of the raw policies table."""
    return _models(spark, root).stage_policies


def stage_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of the policy status change log."""
    return _models(spark, root).stage_status_history


def stage_insureds(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of insured persons."""
    return _models(spark, root).stage_insureds


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Projection of the product list."""
    return _models(spark, root).stage_products


def stage_coverages(spark: SparkSession, root: str) -> DataFrame:
    """Projection of coverages with ``limit`` renamed ``coverage_limit``."""
    return _models(spark, root).stage_coverages


def stage_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of premium payments with ``year`` renamed ``active_year``."""
    return _models(spark, root).stage_premiums


def stage_claims(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of claims with ``status`` renamed ``claim_status``."""
    return _models(spark, root).stage_claims


# History and the active book


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each policy's newest status-history row with its product and insured."""
    return _models(spark, root).latest_status


def status_periods(spark: SparkSession, root: str) -> DataFrame:
    """Status periods derived from the change log."""
    return _models(spark, root).status_periods


def active_premiums(spark: SparkSession, root: str) -> DataFrame:
    """All payments of currently active policies."""
    return _models(spark, root).active_premiums


def active_claims(spark: SparkSession, root: str) -> DataFrame:
    """All claims of currently active policies."""
    return _models(spark, root).active_claims


def active_coverages(spark: SparkSession, root: str) -> DataFrame:
    """Coverages of currently active policies."""
    return _models(spark, root).active_coverages


def active_portfolio(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active policies with insured attributes and age band."""
    return _models(spark, root, as_of).active_portfolio


# Marts and dimensions


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` of the session's workspace folder and return the stored table.

    Running again makes a new version; results returned before stay readable.
    """
    path = f"{workspace(df.sparkSession)}/tables/{name}"
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def portfolio_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly loss ratio, frequency, severity and per-policy amounts by segment."""
    return publish_view(_models(spark, root, as_of).portfolio_summary, "portfolio_summary")


def coverage_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active policy coverages with product and insured segment."""
    return _stored(_models(spark, root, as_of).coverage_summary, "coverage_summary")


def status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Status on day 1 of each active policy-month with money movement."""
    return _models(spark, root).status_timeline


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products."""
    return _stored(_models(spark, root).product_dimension, "product_dimension")


def coverage_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct coverage terms."""
    return _stored(_models(spark, root).coverage_dimension, "coverage_dimension")


# Status history analyses


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per status change that has a predecessor."""
    return history.status_transitions(_models(spark, root).stage_status_history)


def monthly_status_flows(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions per month and (from, to) pair."""
    return reports.monthly_status_flows(status_transitions(spark, root))


def status_as_of(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Status periods that contain ``day`` (default today)."""
    return history.status_as_of(_models(spark, root).status_periods, day)


def status_known_at(spark: SparkSession, root: str, moment=None) -> DataFrame:
    """Each policy's status as known at ``moment`` (default now)."""
    return history.status_known_at(_models(spark, root).stage_status_history, moment)


def policy_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose stored status differs from their newest history status."""
    m = _models(spark, root)
    return reports.policy_status_mismatch(m.stage_policies, m.stage_status_history)


def active_past_expiry(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Policies still active although expired before ``as_of`` (default today)."""
    m = _models(spark, root)
    return reports.active_past_expiry(m.stage_policies, m.stage_status_history, as_of)


# Active book analyses


def portfolio_summary_yearly(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Yearly KPIs per product and insured segment."""
    m = _models(spark, root, as_of)
    return marts.portfolio_summary_yearly(m.latest_status, m.stage_premiums, m.stage_claims, m.active_portfolio)


def active_book_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Policies and insured persons per segment of the active book."""
    return reports.active_book_segments(_models(spark, root, as_of).active_portfolio)


def coverage_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Coverages per active policy."""
    return reports.coverage_count(_models(spark, root, as_of).coverage_summary)


def coverage_type_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Coverage analysis per coverage type over the active book."""
    return reports.coverage_type_summary(_models(spark, root, as_of).coverage_summary)


def policy_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Premiums and claims per active policy-month, claim-only months included."""
    m = _models(spark, root)
    return reports.policy_month_totals(m.latest_status, m.stage_premiums, m.stage_claims)


def dropped_claims(spark: SparkSession, root: str) -> DataFrame:
    """Active claims in months without premium, left out of the monthly summary."""
    m = _models(spark, root)
    return reports.dropped_claims(m.active_claims, m.stage_premiums)


def approx_segment_policy_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sketch-based monthly paying-policy counts per segment."""
    m = _models(spark, root, as_of)
    return reports.approx_segment_policy_count(
        m.latest_status, m.stage_premiums, m.stage_claims, m.active_portfolio
    )


def kpi_reconciliation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly reconciliation of active money with the summary and its dropped claims."""
    m = _models(spark, root, as_of)
    return reports.kpi_reconciliation(m.latest_status, m.stage_premiums, m.stage_claims, m.portfolio_summary)


# Whole-book analyses


def claims_outside_term(spark: SparkSession, root: str) -> DataFrame:
    """Claims dated outside their policy's term."""
    m = _models(spark, root)
    return reports.claims_outside_term(m.stage_claims, m.stage_policies)


def cohort_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Loss ratio per product and issue-year cohort."""
    m = _models(spark, root)
    return reports.cohort_loss_ratio(m.stage_policies, m.stage_premiums, m.stage_claims)


def contract_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contracts by product, issue year and profitability; stores the group of every contract."""
    m = _models(spark, root)
    contracts = reports.contract_profitability(m.stage_policies, m.stage_premiums, m.stage_claims)
    return reports.contract_groups(_stored(contracts, "contract_profitability"))


def earned_premium_monthly(spark: SparkSession, root: str, last=billing.DEFAULT_LAST) -> DataFrame:
    """Premium per policy and month, spread over the days in force up to ``last``."""
    m = _models(spark, root)
    return billing.earned_premium_monthly(m.status_periods, m.stage_premiums, last)


def cohort_earned_loss_ratio(spark: SparkSession, root: str, last=billing.DEFAULT_LAST) -> DataFrame:
    """Claims over earned premium per product, issue year and accident year."""
    m = _models(spark, root)
    return reports.cohort_earned_loss_ratio(
        earned_premium_monthly(spark, root, last), m.stage_claims, m.stage_policies, last
    )


def product_year_premium(spark: SparkSession, root: str) -> DataFrame:
    """Premium per product and recorded payment year."""
    m = _models(spark, root)
    return reports.product_year_premium(m.stage_policies, m.stage_premiums)


def product_year_loss_ratio(spark: SparkSession, root: str, low: float = 0.85, high: float = 1.05) -> DataFrame:
    """Loss ratio per product-year flagged against the band [low, high]."""
    m = _models(spark, root)
    return reports.product_year_loss_ratio(
        reports.product_year_premium(m.stage_policies, m.stage_premiums),
        reports.product_year_claims(m.stage_policies, m.stage_claims),
        low,
        high,
    )


def expand_coverage_templates(spark: SparkSession, root: str) -> DataFrame:
    """Each policy with the coverage set of its product, from the observed catalogue."""
    m = _models(spark, root)
    catalogue = reports.coverage_catalogue(m.stage_policies, m.stage_coverages)
    return reports.expand_coverage_templates(m.stage_policies, catalogue)


def lapse_reinstatement(spark: SparkSession, root: str, last=billing.DEFAULT_LAST) -> DataFrame:
    """Lapses and reinstatements per product and month since the start of cover."""
    m = _models(spark, root)
    return experience.lapse_reinstatement(m.stage_status_history, m.stage_policies, last)


def contract_boundary_test(spark: SparkSession, root: str) -> DataFrame:
    """Premiums and claims by the policy's status on their day; stores those outside cover as a table."""
    m = _models(spark, root)
    money = experience.money_rows(m.stage_premiums, m.stage_claims)
    statuses = _stored(experience.statuses_on_money_days(money, m.stage_status_history), "statuses_on_money_days")
    _stored(experience.money_outside_cover(money, statuses), "money_outside_cover")
    return experience.contract_boundary_totals(money, statuses, m.stage_policies)


def premium_adequacy(spark: SparkSession, root: str, as_of="2025-12-31") -> DataFrame:
    """Expected claims and loss ratio per insured segment of the active book."""
    segments = adequacy.segment_totals(_models(spark, root, as_of).portfolio_summary)
    return adequacy.premium_adequacy(_stored(segments, "segment_totals"))


# Months in force


def _years_in_force(spark: SparkSession, root: str, first, last) -> DataFrame:
    return billing.years_in_force(_models(spark, root).status_periods, first, last)


def billing_calendar(spark: SparkSession, root: str, first=billing.DEFAULT_FIRST, last=billing.DEFAULT_LAST) -> DataFrame:
    """Policy-months that an active period overlaps within [first, last]."""
    return billing.billing_calendar(_models(spark, root).status_periods, first, last)


def monthly_in_force(spark: SparkSession, root: str, first=billing.DEFAULT_FIRST, last=billing.DEFAULT_LAST) -> DataFrame:
    """Policies in force per month of [first, last]."""
    return billing.monthly_in_force(_years_in_force(spark, root, first, last))


def missing_premium_months(
    spark: SparkSession, root: str, first=billing.DEFAULT_FIRST, last=billing.DEFAULT_LAST
) -> DataFrame:
    """Policy-months in force without a payment."""
    return billing.missing_premium_months(
        _years_in_force(spark, root, first, last), _models(spark, root).stage_premiums
    )


# Data quality


def _relations(spark: SparkSession, root: str, as_of=None, store=None) -> dict[str, DataFrame]:
    book = read_book(spark, root)
    models = build_models(book, as_of, store)
    return {**dict(book.items()), **dict(models.items())}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the staging models' declared not-null columns."""
    return quality.check_not_null(_relations(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the staging models' declared unique columns."""
    return quality.check_unique(_relations(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Status and gender values outside the accepted lists."""
    return quality.check_accepted_values(_relations(spark, root))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (policy_id, coverage_id) pairs among coverages."""
    return quality.check_unique_combination(_models(spark, root).stage_coverages)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Premium and claim rows whose policy is unknown."""
    m = _models(spark, root)
    return quality.check_relationships(m.stage_premiums, m.stage_claims, m.stage_policies)


def check_end_after_start(spark: SparkSession, root: str) -> DataFrame:
    """History rows and periods ending before they start."""
    m = _models(spark, root)
    return quality.check_end_after_start(m.stage_status_history, m.status_periods, m.latest_status)


def check_expiry_after_effective(spark: SparkSession, root: str) -> DataFrame:
    """Policies expiring before they take effect."""
    return quality.check_expiry_after_effective(_models(spark, root).stage_policies)


def check_updated_after_effective(spark: SparkSession, root: str) -> DataFrame:
    """Policies last updated before their effective day."""
    return quality.check_updated_after_effective(_models(spark, root).stage_policies)


def quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All 117 declared checks over raw tables and models."""
    relations = _relations(spark, root, as_of, _stored)
    return _stored(quality.quality_report(relations, same_rows=quality.STAGED_ROWS), "quality_report")


def source_freshness(spark: SparkSession, root: str, now=None, column: str = "updated_at") -> DataFrame:
    """Staleness of the policies source against 24 and 48 hours."""
    return quality.source_freshness(read_book(spark, root).policies, now, column)


def unlinked_references(spark: SparkSession, root: str) -> DataFrame:
    """Orphan and NULL references over the six links of the book."""
    return quality.unlinked_references(dict(read_book(spark, root).items()))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated keys per raw table."""
    return quality.duplicate_row_report(dict(read_book(spark, root).items()))


# Jobs that store tables under the session's workspace folder


def _warehouse(spark: SparkSession, job: str) -> str:
    return f"{workspace(spark)}/{job}"


def coverage_units_in_force(
    spark: SparkSession, root: str, first=billing.DEFAULT_FIRST, last=billing.DEFAULT_LAST
) -> DataFrame:
    """Policies, coverage rows and sum insured in force per month and product."""
    m = _models(spark, root)
    return billing.coverage_units_in_force(
        billing.years_in_force(m.status_periods, first, last), m.stage_policies, m.stage_coverages
    )


def coverage_type_monthly(
    spark: SparkSession, root: str, first=billing.DEFAULT_FIRST, last=billing.DEFAULT_LAST
) -> DataFrame:
    """Policies, coverage rows, limits and mean deductible in force per month and coverage type."""
    return billing.coverage_type_monthly(_years_in_force(spark, root, first, last), _models(spark, root).stage_coverages)


def persistency_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Current-status counts and persistency per product and issue-year cohort."""
    m = _models(spark, root)
    return reports.persistency_by_cohort(m.stage_policies, m.stage_status_history)


def activity_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct policy-months with a payment or claim of an active policy."""
    return _models(spark, root).activity_calendar


def monthly_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Active premiums summed per policy and payment month (NULL months form their own group)."""
    m = _models(spark, root)
    return portfolio.active_premium_months(m.latest_status, m.stage_premiums).select(
        "policy_id", "year", "month", "premium_amount"
    )


def monthly_claims(spark: SparkSession, root: str) -> DataFrame:
    """Active claims summed and counted per policy and claim month."""
    m = _models(spark, root)
    return portfolio.active_claim_months(m.latest_status, m.stage_claims)
