"""Status history: the newest status per policy, status periods and transitions.

The change log has one row per status change and no reliable end date.  Two
orders are used, each with full tie-breaks so results never depend on the
physical row order:

* *newest first* (``newest_first``): greatest ``updated_at``, then greatest
  ``start_date``, ``status`` and ``end_date``, NULL lowest in each.  It picks a
  policy's current status.
* *change order* (``change_order``): ``start_date`` ascending, then
  ``updated_at``, ``status`` and ``end_date`` ascending, NULL last in each.  It
  chains the changes into periods and transitions.

Scale notes.  The newest row per policy is a ``row_number() = 1`` filter,
which Spark plans as a partial top-1 on the map side of the shuffle, so a
policy with millions of rows ships one row per map task.  Periods and
transitions never sort a whole policy in one task: exact copies are
collapsed by an aggregation first, neighbours are found inside
``(policy_id, start_date)`` groups, and the link between consecutive days
comes from a per-policy window over *distinct start days only*, which is
bounded by the number of calendar days rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.calendar import as_date, as_timestamp, previous_day
from policyframe.operators.skew import collapse_copies, deal_out, replicate_rows

HISTORY_COLUMNS = ["policy_id", "status", "start_date", "end_date", "updated_at"]


def newest_first() -> list[Column]:
    """Sort keys that put a policy's newest history row first."""
    return [
        F.desc_nulls_last("updated_at"),
        F.desc_nulls_last("start_date"),
        F.desc_nulls_last("status"),
        F.desc_nulls_last("end_date"),
    ]


def change_order() -> list[Column]:
    """Sort keys that chain a policy's changes from first to last."""
    return [
        F.asc_nulls_last("start_date"),
        F.asc_nulls_last("updated_at"),
        F.asc_nulls_last("status"),
        F.asc_nulls_last("end_date"),
    ]


def _within_day() -> list[Column]:
    """Change order inside one start day."""
    return change_order()[1:]


def _within_day_reversed() -> list[Column]:
    return [F.desc_nulls_first("updated_at"), F.desc_nulls_first("status"), F.desc_nulls_first("end_date")]


def _days() -> Window:
    """A policy's distinct start days in change order (NULL day last)."""
    return Window.partitionBy("policy_id").orderBy(F.asc_nulls_last("start_date"))


def newest_history_rows(history: DataFrame) -> DataFrame:
    """One row per ``policy_id`` of the history: its newest row (``newest_first``)."""
    w = Window.partitionBy("policy_id").orderBy(*newest_first())
    return history.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_status(history: DataFrame, policies: DataFrame) -> DataFrame:
    """Each policy's newest history row with the policy's product and insured.

    ``history`` and ``policies`` are the staged tables.  The picked row is
    joined to every policies row of the same id, so a repeated policy row
    repeats the output; history without a policy and policies without history
    give no row.  ``policies.status`` plays no part: the history decides.
    """
    picked = newest_history_rows(history)
    return picked.join(policies.select("policy_id", "product_id", "insured_id"), "policy_id").select(
        "policy_id",
        "product_id",
        "insured_id",
        F.col("status").alias("policy_status"),
        "start_date",
        "end_date",
        "updated_at",
    )


def active_rows(latest: DataFrame) -> DataFrame:
    """Rows of ``latest_status`` whose status is exactly 'active' (case and spaces matter)."""
    return latest.where(F.col("policy_status") == F.lit("active"))


def _tuples_by_day(history: DataFrame) -> DataFrame:
    """Distinct history rows with copy counts and their position inside the start day."""
    tuples = deal_out(collapse_copies(history.select(*HISTORY_COLUMNS), HISTORY_COLUMNS), "policy_id", "start_date")
    day = Window.partitionBy("policy_id", "start_date")
    return tuples.withColumns(
        {
            "_pos": F.row_number().over(day.orderBy(*_within_day())),
            "_pos_from_end": F.row_number().over(day.orderBy(*_within_day_reversed())),
            "_prev_status": F.lag("status").over(day.orderBy(*_within_day())),
        }
    )


def status_periods(history: DataFrame) -> DataFrame:
    """Turn the change log into periods, one per history row (repeats included).

    A period ends the day before the next change in change order starts; the
    policy's last change stays open (NULL end), as does a change followed by
    one with a NULL start.  The raw ``end_date`` is discarded.  Two changes on
    one day (or an exact repeat) give the earlier one a period that ends the
    day before it starts.
    """
    tuples = _tuples_by_day(history)
    is_day_last = F.col("_pos_from_end") == 1
    # Every copy except the day's very last one is followed by a change on
    # the same day, so it ends the day before its own start.
    same_day = tuples.select(
        "policy_id",
        F.col("status").alias("policy_status"),
        "start_date",
        previous_day("start_date").alias("end_date"),
        "updated_at",
        (F.col("_copies") - F.when(is_day_last, 1).otherwise(0)).alias("_copies"),
    )
    # The last copy of a day ends the day before the policy's next start day.
    closing = deal_out(tuples.where(is_day_last), "policy_id").select(
        "policy_id",
        F.col("status").alias("policy_status"),
        "start_date",
        previous_day(F.lead("start_date").over(_days())).alias("end_date"),
        "updated_at",
        F.lit(1).cast("long").alias("_copies"),
    )
    return replicate_rows(same_day.unionByName(closing))


def status_transitions(history: DataFrame) -> DataFrame:
    """One row per history row that has a predecessor in change order.

    ``from_status`` is the predecessor's status, ``to_status`` this row's and
    ``transition_date`` this row's start date.  A policy with n rows gives
    n - 1 transitions; repeats give transitions from a status to itself.
    """
    tuples = _tuples_by_day(history)
    # Copies after the first follow an identical row.
    repeats = tuples.select(
        "policy_id",
        F.col("status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("start_date").alias("transition_date"),
        (F.col("_copies") - 1).alias("_copies"),
    )
    # The first copy of a row that is not first in its day follows the previous row of that day.
    within_day = tuples.where(F.col("_pos") > 1).select(
        "policy_id",
        F.col("_prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("start_date").alias("transition_date"),
        F.lit(1).cast("long").alias("_copies"),
    )
    # The first row of a day follows the last row of the policy's previous day.
    days = tuples.where((F.col("_pos") == 1) | (F.col("_pos_from_end") == 1)).groupBy(
        "policy_id", "start_date"
    ).agg(
        F.max(F.when(F.col("_pos") == 1, F.struct("status"))).alias("_first"),
        F.max(F.when(F.col("_pos_from_end") == 1, F.struct("status"))).alias("_last"),
    )
    across_days = (
        days.withColumn("_prev_last", F.lag("_last").over(_days()))
        .where(F.col("_prev_last").isNotNull())
        .select(
            "policy_id",
            F.col("_prev_last.status").alias("from_status"),
            F.col("_first.status").alias("to_status"),
            F.col("start_date").alias("transition_date"),
            F.lit(1).cast("long").alias("_copies"),
        )
    )
    return replicate_rows(repeats.unionByName(within_day).unionByName(across_days))


def period_contains(day: Column) -> Column:
    """Periods whose closed range [start_date, end_date] holds ``day``; NULL end is open."""
    return (F.col("start_date") <= day) & (F.col("end_date").isNull() | (day <= F.col("end_date")))


def changes_by_day(history: DataFrame) -> DataFrame:
    """The change that holds from each start day on: policy_id, start_date, status, updated_at.

    Of several changes on one day, that is the last one in change order; the
    periods of the others end before they start.  Rows without a start day
    begin no period that contains a day.
    """
    # NULL is last in change order, so it wins.
    order = F.struct(F.col("updated_at").isNull(), "updated_at", F.col("status").isNull(), "status")
    last = F.max_by(F.struct("status", "updated_at"), order)
    return (
        history.where(F.col("start_date").isNotNull())
        .groupBy("policy_id", "start_date").agg(last.alias("_change"))
        .select("policy_id", "start_date", "_change.status", "_change.updated_at")
    )


def periods_on_days(history: DataFrame, asked: DataFrame) -> DataFrame:
    """The status period that contains each asked day, as the rows of ``asked`` with the period's columns.

    ``asked`` has policy_id, day and any other columns; a day without a period
    keeps its row with NULLs.  Days and changes are stacked, and one window over
    each policy's days carries the latest change forward.  Where ``asked`` is
    distinct, its rows are bounded by the calendar, however many changes or
    payments a policy has.
    """
    change = F.struct(F.col("status").alias("policy_status"), "start_date", "updated_at")
    others = [c for c in asked.columns if c not in ("policy_id", "day")]
    changes = changes_by_day(history).select(
        "policy_id", F.col("start_date").alias("day"), F.lit(False).alias("_asked"), change.alias("_change"), "start_date",
        *(F.lit(None).cast(asked.schema[c].dataType).alias(c) for c in others),
    )
    stacked = changes.union(asked.select(
        "policy_id", "day", F.lit(True), F.lit(None).cast(changes.schema["_change"].dataType), F.lit(None).cast("date"), *others
    ))
    by_day = Window.partitionBy("policy_id").orderBy("day", "_asked")
    next_start = F.expr("lead(start_date) IGNORE NULLS OVER (PARTITION BY policy_id ORDER BY day, _asked)")
    return (
        stacked.select("*", F.last("_change", ignorenulls=True).over(by_day).alias("_current"), next_start.alias("_next"))
        .where("_asked")
        .select(
            *asked.columns, "_current.policy_status", "_current.start_date",
            F.when(F.col("_current").isNotNull(), previous_day("_next")).alias("end_date"), "_current.updated_at",
        )
    )


def status_as_of(periods: DataFrame, day) -> DataFrame:
    """Every status period that contains ``day`` (both ends inclusive)."""
    d = as_date(day)
    return periods.where(period_contains(d)).select(
        "policy_id", "policy_status", "start_date", "end_date", "updated_at"
    )


def status_known_at(history: DataFrame, moment=None) -> DataFrame:
    """Each policy's newest status using only rows recorded at or before ``moment``."""
    t = as_timestamp(moment)
    known = history.where(F.col("updated_at") <= t)
    return newest_history_rows(known).select(
        "policy_id",
        F.col("status").alias("policy_status"),
        "start_date",
        "end_date",
        "updated_at",
    )


def newest_status_rows(history: DataFrame) -> DataFrame:
    """Newest history row per policy in the published column layout."""
    return newest_history_rows(history).select(
        "policy_id",
        F.col("status").alias("policy_status"),
        "start_date",
        "end_date",
        "updated_at",
    )
