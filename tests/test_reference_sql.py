"""Queries against their reference SQL on DuckDB, over tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from policyframe.plans import queries as q
from policyframe.plans import reference_sql as sql
from tests.compare import assert_same_bag, duckdb_book

QUERIES = [
    "stage_policies", "stage_status_history", "stage_insureds", "stage_products", "stage_coverages",
    "stage_premiums", "stage_claims", "status_periods", "product_dimension", "coverage_dimension",
    "status_transitions", "monthly_status_flows", "status_as_of", "status_known_at", "claims_outside_term",
    "cohort_loss_ratio", "product_year_premium", "product_year_loss_ratio", "expand_coverage_templates",
    "billing_calendar", "monthly_in_force", "missing_premium_months", "check_not_null", "check_unique",
    "check_accepted_values", "check_unique_combination", "check_relationships", "check_expiry_after_effective",
    "check_updated_after_effective", "unlinked_references", "duplicate_row_report",
    "coverage_units_in_force",
]


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duckdb(odd_folder):
    return duckdb_book(odd_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, odd_folder, odd_duckdb, name):
    assert_same_bag(getattr(q, name)(spark, odd_folder), odd_duckdb, getattr(sql, name.upper()))
