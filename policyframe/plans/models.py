"""The eighteen models of the policy book, composed lazily from the raw tables.

``build_models`` wires staging, history, active-book, mart and dimension
models together as one lineage of DataFrames.  Nothing runs until a model is
read or stored; Catalyst then plans only what that model needs, so asking
for ``product_dimension`` never touches the premiums.

A job that reads many models would derive their common inputs once for each of
them.  It can have these stored on first use instead (``store``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from policyframe.operators import history, marts, portfolio, staging
from policyframe.sources.book import Book

MODEL_NAMES = (
    "stage_policies",
    "stage_status_history",
    "stage_insureds",
    "stage_products",
    "stage_coverages",
    "stage_premiums",
    "stage_claims",
    "latest_status",
    "status_periods",
    "active_premiums",
    "active_claims",
    "active_coverages",
    "active_portfolio",
    "portfolio_summary",
    "coverage_summary",
    "status_timeline",
    "product_dimension",
    "coverage_dimension",
)

# Models stored as tables and replaced in full; the others are published as views.
STORED_MODELS = ("coverage_summary", "product_dimension", "coverage_dimension")


class Models:
    """The eighteen models of one book, each built on first access.

    Building a DataFrame makes Spark analyze its plan, so a query that needs
    one model does not pay for constructing the other seventeen.

    ``store`` takes a DataFrame and its name, stores it and returns the stored
    table.  With it, whatever several models derive from is computed once.
    """

    def __init__(self, book: Book, as_of=None, store: Callable[[DataFrame, str], DataFrame] | None = None):
        self.book = book
        self.as_of = as_of
        self.store = store

    def _once(self, df: DataFrame, name: str) -> DataFrame:
        return self.store(df, name) if self.store else df

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.get(name)) for name in MODEL_NAMES]

    @cached_property
    def stage_policies(self) -> DataFrame:
        return staging.stage_policies(self.book.policies)

    @cached_property
    def stage_status_history(self) -> DataFrame:
        return staging.stage_status_history(self.book.policy_status_history)

    @cached_property
    def stage_insureds(self) -> DataFrame:
        return staging.stage_insureds(self.book.insureds)

    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self.book.products)

    @cached_property
    def stage_coverages(self) -> DataFrame:
        return staging.stage_coverages(self.book.coverages)

    @cached_property
    def stage_premiums(self) -> DataFrame:
        return staging.stage_premiums(self.book.premiums)

    @cached_property
    def stage_claims(self) -> DataFrame:
        return staging.stage_claims(self.book.claims)

    @cached_property
    def latest_status(self) -> DataFrame:
        return self._once(history.latest_status(self.stage_status_history, self.stage_policies), "latest_status")

    @cached_property
    def status_periods(self) -> DataFrame:
        return history.status_periods(self.stage_status_history)

    @cached_property
    def active_premiums(self) -> DataFrame:
        return portfolio.active_premiums(self.latest_status, self.stage_premiums)

    @cached_property
    def active_claims(self) -> DataFrame:
        return portfolio.active_claims(self.latest_status, self.stage_claims)

    @cached_property
    def active_coverages(self) -> DataFrame:
        return portfolio.active_coverages(self.latest_status, self.stage_coverages)

    @cached_property
    def active_portfolio(self) -> DataFrame:
        return self._once(portfolio.active_portfolio(self.latest_status, self.stage_insureds, self.as_of), "active_portfolio")

    @cached_property
    def premium_months(self) -> DataFrame:
        return self._once(portfolio.premium_months(self.stage_premiums), "premium_months")

    @cached_property
    def claim_months(self) -> DataFrame:
        return self._once(portfolio.claim_months(self.stage_claims), "claim_months")

    @cached_property
    def activity_calendar(self) -> DataFrame:
        if self.store:
            return marts.activity_calendar(self.latest_status, self.premium_months, self.claim_months)
        paid = portfolio.months_of(self.stage_premiums, "payment_date")
        return marts.activity_calendar(self.latest_status, paid, portfolio.months_of(self.stage_claims, "claim_date"))

    @cached_property
    def portfolio_summary(self) -> DataFrame:
        return marts.portfolio_summary(self.latest_status, self.premium_months, self.claim_months, self.active_portfolio)

    @cached_property
    def coverage_summary(self) -> DataFrame:
        return marts.coverage_summary(self.active_coverages, self.active_portfolio)

    @cached_property
    def status_timeline(self) -> DataFrame:
        return marts.status_timeline(self.stage_status_history, self.activity_calendar)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return marts.product_dimension(self.stage_products)

    @cached_property
    def coverage_dimension(self) -> DataFrame:
        return marts.coverage_dimension(self.stage_coverages)


def build_models(book: Book, as_of=None, store: Callable[[DataFrame, str], DataFrame] | None = None) -> Models:
    """All eighteen models over ``book``; ``as_of`` (default today) sets insured ages."""
    return Models(book, as_of, store)
