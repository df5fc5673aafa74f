"""Stored tables survive stops and later writes, feeds share a store, and incomplete files are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from policyframe.operators.history import status_periods
from policyframe.operators.staging import stage_status_history
from policyframe.sources.book import read_raw, table_path
from policyframe.sources.schemas import RAW_TABLES
from policyframe.sources.tables import publish_table, read_table, write_table
from policyframe.sources.versions import Store, unused_folders
from tests.book import write_book


def test_failed_write_keeps_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    assert write_table(spark.range(5), path) == 5
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(3).withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")), path)
    before = read_table(spark, path)
    assert before.count() == 5
    write_table(spark.range(2), path)
    assert read_table(spark, path).count() == 2
    # What was read before the write stays readable.
    assert before.count() == 5


def test_changes_count_only_once_committed(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    parity = (F.col("id") % 2).cast("string")
    assert store.write(spark.range(10), "numbers", parity) == 10
    store.write(spark.range(3), "others")
    assert not Store(spark, store.folder).exists
    store.commit()
    # Stopped between writing and committing: both tables stay as they were.
    stopped = Store(spark, store.folder)
    stopped.write(spark.range(0), "numbers", parity, ["0"])
    stopped.write(spark.range(1), "others")
    found = Store(spark, store.folder)
    assert (found.rows("numbers").count(), found.rows("others").count()) == (10, 3)
    stopped.commit()
    found = Store(spark, store.folder)
    assert sorted(row.id for row in found.rows("numbers").collect()) == [1, 3, 5, 7, 9]
    assert found.rows("others").count() == 1


def test_old_versions_are_listed_and_own_ones_removed(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    for size in (1, 2, 3):
        write_table(spark.range(size), path)
    assert len(unused_folders(spark, path)) == 2 and unused_folders(spark, path, keep=3) == []
    write_table(spark.range(4), path, keep=2)
    assert unused_folders(spark, path, keep=2) == [] and len(unused_folders(spark, path)) == 1
    assert read_table(spark, path).count() == 4


def test_published_table_is_plain_and_replaced_in_full(spark, scratch_dir):
    assert publish_table(spark.range(5), "published_numbers", f"{scratch_dir}/numbers") == 5
    assert spark.table("published_numbers").count() == 5
    assert publish_table(spark.range(7), "published_numbers", f"{scratch_dir}/numbers") == 7
    assert spark.table("published_numbers").count() == 7


@pytest.mark.parametrize("name", RAW_TABLES)
def test_missing_column_fails_the_load(spark, scratch_dir, name):
    book = write_book(spark, f"{scratch_dir}/whole")
    whole = spark.read.parquet(table_path(book, name))
    whole.withColumnRenamed(whole.columns[-1], "renamed").write.parquet(table_path(f"{scratch_dir}/broken", name))
    with pytest.raises(ValueError, match=whole.columns[-1]):
        read_raw(spark, f"{scratch_dir}/broken", name)


def test_sketch_of_a_large_group(spark):
    counted = spark.range(60_000).agg(F.theta_sketch_estimate(F.theta_sketch_agg("id", 14))).first()[0]
    assert abs(counted - 60_000) <= 3_000
