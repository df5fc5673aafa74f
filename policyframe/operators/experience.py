"""Experience of the whole book: cover that is lost and regained, and money outside cover.

Statuses count in one spelling here, whatever their case and outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.calendar import as_date
from policyframe.functions.kpis import safe_ratio, zero_fill
from policyframe.operators.cleaning import harmonized_status
from policyframe.operators.history import changes_by_day, periods_on_days


def _products(policies: DataFrame) -> DataFrame:
    """Every product that the policies rows name for a policy, NULL included."""
    return policies.select("policy_id", "product_id").distinct()


def cover_spells(history: DataFrame, last) -> DataFrame:
    """Each stretch of days in force up to ``last``: policy_id, first_day, before, start, end, lapsed, days_out.

    ``first_day`` is the policy's first day in force, ``before`` the last day of
    the stretch before, NULL for the first one.  A stretch lasts until the
    next change, so a policy may have several in a row.  It is ``lapsed`` if the
    next change leaves the policy out of force for another reason than expiry;
    ``days_out`` then counts the days until it is in force again, NULL if it
    never is.
    """
    days = changes_by_day(history).where(F.col("start_date") <= as_date(last)).select(
        "policy_id", F.col("start_date").alias("start"), harmonized_status(F.col("status")).alias("status")
    )
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    # From the last change back, what follows a change has been seen before it.
    backwards = Window.partitionBy("policy_id").orderBy(F.desc("start"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    followed = days.select(
        "policy_id", "start", active.alias("active"),
        F.lag(F.struct("start", "status")).over(backwards).alias("next"),
        F.min(F.when(active, F.col("start"))).over(later).alias("regained"),
        F.min(F.when(active, F.col("start"))).over(Window.partitionBy("policy_id")).alias("first_day"),
    ).where("active")
    next_status = F.coalesce("next.status", F.lit(""))
    lapsed = F.col("next").isNotNull() & ~next_status.isin("active", "expired")
    end = F.coalesce(F.date_sub("next.start", 1), as_date(last))
    return followed.select(
        "policy_id", "first_day", F.lead(end).over(backwards).alias("before"), "start", end.alias("end"),
        lapsed.alias("lapsed"),
        F.when(lapsed, F.datediff("regained", "next.start")).alias("days_out"),
    )


def lapse_reinstatement(history: DataFrame, policies: DataFrame, last) -> DataFrame:
    """Policies in force, lapses and reinstatements per product and month since the start of cover.

    A lapse counts in the month of the last day in force.  Days after ``last``
    play no part.  A policy counts once under each product of its policies rows;
    one without such rows is left out.
    """
    def duration(day: str) -> Column:
        return 12 * (F.year(day) - F.year("first_day")) + F.month(day) - F.month("first_day")

    # A month that the stretch before has reached is counted there.
    uncounted = F.greatest(duration("start"), duration("before") + 1)
    spells = cover_spells(history, last).select(
        "policy_id", uncounted.alias("from"), duration("end").alias("to"), "lapsed", F.when(F.col("lapsed"), F.col("days_out")).alias("days_out")
    )
    # Stretches over the same months are added up before these are told apart.
    alike = spells.join(_products(policies), "policy_id").groupBy("product_id", "from", "to").agg(
        F.count(F.lit(1)).alias("policies"), F.count_if("lapsed").alias("lapses"),
        F.count("days_out").alias("reinstated"), F.sum("days_out").alias("days_out"),
    )
    months = alike.withColumn("duration", F.explode(F.sequence(F.least("from", "to"), F.col("to"))))
    ends = F.col("duration") == F.col("to")
    return (
        months.groupBy("product_id", "duration")
        .agg(
            F.sum(F.when(F.col("duration") >= F.col("from"), F.col("policies")).otherwise(0)).alias("policies"),
            F.sum(F.when(ends, F.col("lapses")).otherwise(0)).alias("lapses"),
            F.sum(F.when(ends, F.col("reinstated")).otherwise(0)).alias("reinstated"),
            F.sum(F.when(ends, F.col("days_out"))).alias("_days_out"),
        )
        .select(
            "product_id", "duration", "policies", "lapses", "reinstated",
            safe_ratio("lapses", "policies").alias("lapse_rate"),
            safe_ratio("_days_out", "reinstated").alias("mean_days_out"),
        )
    )


def money_rows(premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Every premium and claim: flow ('premium' or 'claim'), money_id, policy_id, day, amount."""
    return premiums.select(
        F.lit("premium").alias("flow"), F.col("premium_id").alias("money_id"), "policy_id",
        F.col("payment_date").alias("day"), F.col("amount").cast("double").alias("amount"),
    ).union(claims.select(F.lit("claim"), "claim_id", "policy_id", "claim_date", F.col("claim_amount").cast("double")))


def statuses_on_money_days(money: DataFrame, history: DataFrame) -> DataFrame:
    """The policy's status on every day with a premium or claim: policy_id, day, status_on_day.

    NULL where no status period contains the day.
    """
    return periods_on_days(history, money.select("policy_id", "day").distinct()).select(
        "policy_id", "day", harmonized_status(F.col("policy_status")).alias("status_on_day")
    )


def money_outside_cover(money: DataFrame, statuses: DataFrame) -> DataFrame:
    """The premiums and claims of days on which their policy was not active, with the status on that day."""
    covered = F.coalesce(F.col("status_on_day") == "active", F.lit(False))
    return money.join(statuses, ["policy_id", "day"], "left").where(~covered).select(*money.columns, "status_on_day")


def contract_boundary_totals(money: DataFrame, statuses: DataFrame, policies: DataFrame) -> DataFrame:
    """Premiums and claims per product, year and the policy's status on that day.

    Money is added up per policy and day before any join.  It counts once under
    each product of the policy's rows, and under NULL for unknown policies.
    """
    flows = ("premium", "claim")
    sums = [
        (F.count_if(F.col("flow") == flow).alias(f"_{flow}_rows"), F.sum(F.when(F.col("flow") == flow, zero_fill("amount"))).alias(f"_{flow}"))
        for flow in flows
    ]
    # Both flows share a row, so that the sums meet the statuses where they are, without another shuffle.
    daily = money.groupBy("policy_id", "day").agg(*(column for pair in sums for column in pair))
    of_flow = [F.struct(F.lit(flow).alias("flow"), F.col(f"_{flow}_rows").alias("rows"), F.col(f"_{flow}").alias("amount")) for flow in flows]
    per_policy = (
        daily.join(statuses, ["policy_id", "day"], "left")
        .select("policy_id", "day", "status_on_day", F.inline(F.array(*of_flow)))
        .where("rows > 0")
        .groupBy("flow", "policy_id", F.year("day").alias("year"), "status_on_day")
        .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    )
    return per_policy.join(_products(policies), "policy_id", "left").groupBy("flow", "product_id", "year", "status_on_day").agg(
        F.sum("rows").alias("row_count"), F.sum("amount").alias("amount")
    )
