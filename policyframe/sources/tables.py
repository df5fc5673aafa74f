"""Stored tables, exported folders and views.

Models are published either as temporary views (recomputed when read) or as
stored Parquet tables.  A stored table keeps its versions (see ``versions``):
replacing it never touches the rows that earlier readers use.  Exports are plain
folders of files for programs that know no versions.  Writes count their rows
while the data is written, so no second pass over the output is needed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from policyframe.sources.versions import Store, rows_observed


def write_table(df: DataFrame, path: str, keep: int | None = None) -> int:
    """Store ``df`` as the new version of the table at ``path``; return rows written.

    A stop at any point leaves the version before.  DataFrames read from older
    versions stay readable, unless ``keep`` limits how many versions this
    process leaves behind.
    """
    store = Store(df.sparkSession, path)
    rows = store.write(df)
    store.commit(keep)
    return rows


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The plain Parquet folders that hold the current rows of the table at ``path``.

    A path without versions is a plain folder or file itself.
    """
    store = Store(spark, path)
    return store.folders() if store.exists else [path]


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the current version of a stored table, or a plain Parquet path, with an explicit schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*table_folders(spark, path))


def publish_table(df: DataFrame, name: str, path: str) -> int:
    """Store ``df`` at ``path`` and make it the table ``name`` of the session's catalog; return rows written.

    The catalog's table points to one plain Parquet folder, so any reader of the
    catalog can use it.  Publishing again moves the pointer in one step: readers
    see the old table or the new one.
    """
    spark = df.sparkSession
    rows = write_table(df, path)
    (folder,) = table_folders(spark, path)
    quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return rows


def export_folder(df: DataFrame, path: str, fmt: str, options: dict[str, str]) -> int:
    """Write ``df`` as a plain folder of files in place of what was there; return rows written.

    The files go to a new folder first, which takes the name of the old one
    when it is complete.  The old folder stays beside it as ``_replaced-...``
    for its owner to remove.  A stop between the two renames leaves both
    folders under their other names; running the export again completes it.
    """
    observation = Observation("rows_written")
    parent, name = posixpath.split(path.rstrip("/"))
    run = f"{uuid.uuid4().hex}-{name}"
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.options(**options).format(fmt).save(f"{parent}/_written-{run}")
    paths = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = paths(path)
    files = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and not files.rename(target, paths(f"{parent}/_replaced-{run}")):
        raise OSError(f"could not set {path} aside")
    if not files.rename(paths(f"{parent}/_written-{run}"), target):
        raise OSError(f"could not name the new folder {path}")
    return rows_observed(observation)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
