"""Readers and writers: exact CSV round trips and loads that fail on values that do not fit."""

from __future__ import annotations

import os

import pytest
from policyframe.sources.book import read_raw


def test_parquet_load_fails_on_a_type_that_does_not_fit(spark, tmp_path):
    # A made-up premiums file whose amount column holds text.
    spark.createDataFrame(
        [("PMT1", "P1", "a lot", None, "card", 2024)],
        "premium_id string, policy_id string, amount string, payment_date date, payment_method string, year int",
    ).write.parquet(str(tmp_path / "premiums.parquet"))
    with pytest.raises(Exception):
        read_raw(spark, str(tmp_path), "premiums").collect()
