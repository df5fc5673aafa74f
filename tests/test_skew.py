"""Skew helpers and the skew-safe history operators against plain, brute-force versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from policyframe.operators import history
from policyframe.operators.skew import frequent_keys, replicate_rows, spread_join
from policyframe.sources.schemas import POLICY_STATUS_HISTORY


def test_replicate_rows_small_and_chunked_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 10), ("e", -2)], "k string, _copies long")
    out = replicate_rows(df, chunk=3)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 3, "d": 10}
    assert out.columns == ["k"]


def test_a_frequent_key_is_spread_over_tasks(spark):
    many = spark.range(20_000).select("id", F.when(F.col("id") < 15_000, "hot").otherwise(F.col("id").cast("string")).alias("p"))
    frequent = {row.p: row._parts for row in frequent_keys(many, "p", 2000).collect()}
    assert frequent == {"hot": 8}
    few = spark.createDataFrame([("hot", 1), ("16000", 2), ("none", 3)], "p string, c int")
    joined = spread_join(few, many, "p", ["id"], keep_few=True, rows_per_task=2000)
    assert joined.count() == 15_002


def _hot_history(spark):
    d, t = dt.date, dt.datetime
    rows = []
    # One policy with many changes on one day, repeated copies and a NULL start.
    for i in range(40):
        rows.append(("HOT", ["active", "cancelled", "Active", None][i % 4], d(2024, 1, 1 + i % 3), None,
                     t(2024, 1, 1, i % 7) if i % 5 else None))
    rows += [("HOT", "active", d(2024, 2, 1), None, t(2024, 2, 1))] * 25
    rows += [("HOT", "expired", None, None, t(2024, 3, 1))] * 3
    rows += [("P2", "active", d(2024, 1, 1), d(2023, 1, 1), t(2024, 1, 1)), ("P3", None, None, None, None)]
    return spark.createDataFrame(rows, POLICY_STATUS_HISTORY)


def _plain_order():
    return Window.partitionBy("policy_id").orderBy(*history.change_order())
