"""Reading the raw policy book.

A *book folder* holds one Parquet file, folder or stored table per raw table,
named ``<table>.parquet``.  Tables are read with their declared schema, never with
inference, so a column whose stored type does not fit fails the read.
Reading is lazy: column pruning and filter pushdown reach the Parquet scan
through Catalyst.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policyframe.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from policyframe.sources.tables import table_folders


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` inside a book folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a book folder with its declared schema; a missing column is an error."""
    path = table_path(root, name)
    folders = table_folders(spark, path)
    stored = spark.read.parquet(*folders).columns
    missing = [c for c in RAW_SCHEMAS[name].names if c not in stored]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(*folders)


class Book:
    """The seven raw tables of a policy book, as lazy DataFrames.

    Each table is given either as a DataFrame or as a function that reads
    it; a reader runs on first access only, so a query that uses three
    tables never lists the files of the other four.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(RAW_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = self._tables[name] = value()
        return value

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in RAW_TABLES]

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def insureds(self) -> DataFrame:
        return self.table("insureds")

    @property
    def policies(self) -> DataFrame:
        return self.table("policies")

    @property
    def policy_status_history(self) -> DataFrame:
        return self.table("policy_status_history")

    @property
    def coverages(self) -> DataFrame:
        return self.table("coverages")

    @property
    def premiums(self) -> DataFrame:
        return self.table("premiums")

    @property
    def claims(self) -> DataFrame:
        return self.table("claims")


def read_book(spark: SparkSession, root: str) -> Book:
    """The seven raw tables of a book folder, each read on first use."""
    return Book(**{name: partial(read_raw, spark, root, name) for name in RAW_TABLES})
