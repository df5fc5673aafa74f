"""Months in force and premiums due.

A policy is *in force* in every calendar month that one of its 'active'
status periods overlaps.  Each period is clipped to a reporting range before
it is expanded into months, so one period never yields more rows than the
range has months, however long it lasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.calendar import as_date

DEFAULT_FIRST = dt.date(2023, 1, 1)
DEFAULT_LAST = dt.date(2025, 12, 31)


def years_in_force(periods: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """``(policy_id, year, months)``: the months of each year that share a day with an active period in [first, last].

    The months are the bits 1 to 12 of one number, so a policy takes a row a
    year, and combining the numbers of all periods counts a month once.  Periods
    with a NULL start are skipped, an open end reaches ``last``, and a period
    whose clipped end precedes its clipped start is dropped.
    """
    lo, hi = as_date(first), as_date(last)
    start = F.greatest(F.col("start_date"), lo)
    end = F.least(F.coalesce(F.col("end_date"), hi), hi)
    spans = (
        periods.where((F.col("policy_status") == F.lit("active")) & F.col("start_date").isNotNull())
        .select("policy_id", start.alias("_start"), end.alias("_end"))
        .where(F.col("_end") >= F.col("_start"))
    )
    years = spans.select("*", F.explode(F.sequence(F.year("_start"), F.year("_end"))).alias("year"))
    first_month = F.when(F.col("year") == F.year("_start"), F.month("_start")).otherwise(1)
    last_month = F.when(F.col("year") == F.year("_end"), F.month("_end")).otherwise(12)
    months = _bits(first_month, last_month)
    return years.groupBy("policy_id", "year").agg(F.bit_or(months).alias("months"))


def _bits(first: Column, last: Column) -> Column:
    """A number whose bits ``first`` to ``last`` are set."""
    one = F.lit(1).cast("long")
    return F.call_function("shiftleft", one, last + 1) - F.call_function("shiftleft", one, first)


def by_month(years: DataFrame) -> DataFrame:
    """A row per month for each row of ``years``, whose column ``months`` has the months as bits."""
    every_month = years.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return every_month.where(F.getbit("months", F.col("month")) == 1).drop("months")


def billing_calendar(periods: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Distinct (policy_id, year, month) whose month shares a day with an active period in [first, last]."""
    return by_month(years_in_force(periods, first, last)).select("policy_id", "year", "month")


def monthly_in_force(years: DataFrame) -> DataFrame:
    """Policies in force per calendar month; months with none are absent.

    ``years`` is ``years_in_force``.  Policies with the same months are counted
    together before these are told apart.
    """
    alike = years.groupBy("year", "months").agg(F.count("policy_id").alias("_policies"))
    return by_month(alike).groupBy("year", "month").agg(F.sum("_policies").alias("policy_count"))


def years_paid(premiums: DataFrame) -> DataFrame:
    """``(policy_id, year, paid)``: the months of each year with a dated payment, as the bits 1 to 12 of one number."""
    month = F.month("payment_date")
    dated = premiums.where(F.col("payment_date").isNotNull()).select(
        "policy_id", F.year("payment_date").alias("year"), _bits(month, month).alias("paid")
    )
    return dated.groupBy("policy_id", "year").agg(F.bit_or("paid").alias("paid"))


def missing_premium_months(years: DataFrame, premiums: DataFrame) -> DataFrame:
    """Policy-months in force without any payment dated in that month (arrears to chase).

    ``years`` is ``years_in_force``.  It meets the payments with a row per policy
    and year, and only the months left over become rows.
    """
    unpaid = F.col("months").bitwiseAND(F.bitwise_not(F.coalesce("paid", F.lit(0).cast("long"))))
    left = years.join(years_paid(premiums), ["policy_id", "year"], "left").select("policy_id", "year", unpaid.alias("months"))
    return by_month(left).select("policy_id", "year", "month")


def coverage_units_in_force(years: DataFrame, policies: DataFrame, coverages: DataFrame) -> DataFrame:
    """Coverage units in force per calendar month and product.

    For each month of ``years_in_force`` and each product: the policies in
    force, their coverage rows and their total sum insured (coverage limits),
    the usual basis for spreading a contract's service over its coverage
    period.  Rows without a coverage ID are no coverage: they count in neither
    figure.  Coverages are summed per policy before they meet its years, and
    over all policies with the same months before these are told apart.  A
    policy takes every product its policies rows name.
    """
    cover = coverages.where(F.col("coverage_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_coverages"), F.sum("coverage_limit").alias("_sum_insured")
    )
    products = policies.select("policy_id", "product_id").distinct()
    # A policy has one row per year and product, so rows are policies.
    alike = years.join(products, "policy_id").join(cover, "policy_id", "left").groupBy("year", "months", "product_id").agg(
        F.count(F.lit(1)).alias("_policies"), F.sum("_coverages").alias("_coverages"), F.sum("_sum_insured").alias("_sum_insured")
    )
    return by_month(alike).groupBy("year", "month", "product_id").agg(
        F.sum("_policies").alias("policies_in_force"),
        F.coalesce(F.sum("_coverages"), F.lit(0)).cast("long").alias("coverage_rows"),
        F.sum("_sum_insured").alias("sum_insured"),
    )


def coverage_type_monthly(years: DataFrame, coverages: DataFrame) -> DataFrame:
    """Coverages in force per calendar month and coverage type, whatever the policy's status today.

    Every coverage row with an ID counts in each month of its policy's
    ``years_in_force``.  Rows are summed per policy and type first, so a policy
    joins its years with one row per type, which also makes the joined rows of a
    type its distinct policies.
    """
    per_policy = coverages.where(F.col("coverage_id").isNotNull()).groupBy("policy_id", "coverage_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("coverage_limit").alias("_limit"),
        F.sum("deductible").alias("_deductible"),
        F.count("deductible").alias("_deductibles"),
    )
    sums = [F.sum(c).alias(c) for c in ("_rows", "_limit", "_deductible", "_deductibles")]
    alike = years.join(per_policy, "policy_id").groupBy("year", "months", "coverage_type").agg(
        F.count(F.lit(1)).alias("_policies"), *sums
    )
    return by_month(alike).groupBy("year", "month", "coverage_type").agg(
        F.sum("_policies").alias("policy_count"),
        F.sum("_rows").alias("coverage_rows"),
        F.sum("_limit").alias("total_limit"),
        F.try_divide(F.sum("_deductible"), F.sum("_deductibles")).alias("mean_deductible"),
    )


def covered_days(periods: DataFrame, last=DEFAULT_LAST) -> DataFrame:
    """``(policy_id, year, covered)``: days up to ``last`` inside an active period, for each month of the year.

    A month's days are the bits of one number.  Combining the numbers of all
    periods counts a day once, however many periods hold it, and needs no
    ordering of a policy's periods.
    """
    hi = as_date(last)
    spans = (
        periods.where((F.col("policy_status") == F.lit("active")) & F.col("start_date").isNotNull())
        .select("policy_id", "start_date", F.least(F.coalesce("end_date", hi), hi).alias("_end"))
        .where(F.col("_end") >= F.col("start_date"))
    )
    years = spans.select("*", F.explode(F.sequence(F.year("start_date"), F.year("_end"))).alias("year"))

    def days_of(month: int) -> Column:
        first_day = F.make_date("year", F.lit(month), F.lit(1))
        start, end = F.greatest("start_date", first_day), F.least("_end", F.last_day(first_day))
        return F.when(end >= start, _bits(F.dayofmonth(start), F.dayofmonth(end))).otherwise(0)

    days = years.groupBy("policy_id", "year").agg(*(F.bit_or(days_of(m)).alias(f"_{m}") for m in range(1, 13)))
    return days.select("policy_id", "year", F.array(*(F.bit_count(f"_{m}").cast("int") for m in range(1, 13))).alias("covered"))


def earned_premium_monthly(periods: DataFrame, premiums: DataFrame, last=DEFAULT_LAST) -> DataFrame:
    """Each policy's premium spread by day over the time it is in force, up to the closing date ``last``.

    The premium is every payment of the policy but those dated after ``last``.
    A month earns its share of the policy's covered days.  A policy that paid
    but was never covered gets one row with a NULL month and all its premium,
    so the earned premium always adds up to the premium paid.
    """
    paid = (
        premiums.where(F.col("payment_date").isNull() | (F.col("payment_date") <= as_date(last)))
        .groupBy("policy_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_premium"))
    )
    in_year = F.aggregate("covered", F.lit(0).cast("long"), lambda days, month: days + month)
    years = covered_days(periods, last).withColumn("_all_days", F.sum(in_year).over(Window.partitionBy("policy_id")))
    premium = F.coalesce("_premium", F.lit(0))
    # Years meet the premium before they are split into months; without cover, there is one empty month.
    months = years.join(paid, "policy_id", "full").select("*", F.posexplode_outer("covered").alias("_month", "covered_days"))
    return months.where("covered_days IS NULL OR covered_days > 0").select(
        "policy_id",
        "year",
        (F.col("_month") + 1).alias("month"),
        F.coalesce("covered_days", F.lit(0)).alias("covered_days"),
        F.coalesce(premium * F.col("covered_days") / F.col("_all_days"), premium.cast("double")).alias("earned_premium"),
    )
