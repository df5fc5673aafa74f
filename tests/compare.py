"""Bag comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from policyframe.sources.book import table_path
from policyframe.sources.schemas import RAW_TABLES


def duckdb_book(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``root`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _canon(value, dtype: T.DataType):
    if value is None:
        return "<null>"
    if isinstance(value, float) and math.isnan(value):
        return "<null>"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(f"{float(value):.8g}")
    if isinstance(dtype, T.DateType):
        if hasattr(value, "date") and callable(value.date):
            value = value.date()
        return value.isoformat()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        if hasattr(value, "to_pydatetime"):
            value = value.to_pydatetime()
        if isinstance(value, dt.datetime):
            return value.replace(tzinfo=None).isoformat(sep=" ")
        return str(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    return str(value)


def rows_of(records, schema: T.StructType) -> Counter:
    types = [f.dataType for f in schema.fields]
    return Counter(tuple(_canon(v, t) for v, t in zip(rec, types)) for rec in records)


def spark_bag(df: DataFrame) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], df.schema)


def duckdb_bag(con: duckdb.DuckDBPyConnection, sql: str, schema: T.StructType) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall(), schema)


def assert_same_bag(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    columns, expected = duckdb_bag(con, sql, df.schema)
    assert columns == df.columns, f"columns differ: {df.columns} vs reference {columns}"
    actual = spark_bag(df)
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{sum(actual.values())} rows vs reference {sum(expected.values())}; "
            f"missing {missing}; unexpected {extra}"
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Two Spark frames hold the same rows as bags, doubles compared to 8 significant digits."""
    assert actual.columns == expected.columns, f"{actual.columns} vs {expected.columns}"
    got, want = spark_bag(actual), spark_bag(expected)
    if got != want:
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())}; missing {list((want - got).items())[:5]}; "
            f"unexpected {list((got - want).items())[:5]}"
        )
