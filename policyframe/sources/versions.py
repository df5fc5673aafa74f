"""Stored tables whose content changes in one small step.

A *store* is a folder with one or more tables.  Rows lie in data folders that
never change once they are written, and each table is made up of *parts*, one
data folder each.  A version file says which parts count.  It takes effect when
it appears under its final name, so a stop at any point leaves the version
before, whole and readable, and all tables of a store change together.

A new version names the parts that stay and the ones that are new; nothing is
copied.  DataFrames that were read from an older version keep working for as
long as its data folders exist.

One writer at a time may change a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"
DATA = "_data"
# Column that splits a written table into the folders of its parts.
PART = "stored_part"
WHOLE = "all"

# Data folders that this process wrote, by store; only these may be removed.
_written: dict[str, set[str]] = {}


@dataclass(frozen=True)
class Version:
    """What a store holds: for each table, its parts and their folders below the store.

    ``applied`` has the number of the last batch of every feed, ``settings``
    what the store's owner keeps for later batches.
    """

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    settings: dict[str, str] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def rows_observed(observation: Observation) -> int:
    """The count of a written frame; Spark observes nothing where it knows beforehand that there are no rows."""
    row = observation._jo.getRow()
    return int(row.getLong(0)) if row.size() else 0


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []


def _version_numbers(spark: SparkSession, store: str) -> list[int]:
    files, path = _file_system(spark, store)
    # A store may be asked for where a plain file lies.
    if not files.exists(path) or not files.getFileStatus(path).isDirectory():
        return []
    return [int(name.removesuffix(".json")) for name in _names(spark, f"{store}/{VERSIONS}") if name.endswith(".json")]


def _read_version(spark: SparkSession, store: str, number: int) -> Version:
    files, path = _file_system(spark, f"{store}/{VERSIONS}/{number:010d}.json")
    stream = files.open(path)
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


class Store:
    """The tables of one folder at its latest version, with changes that take effect together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        numbers = _version_numbers(spark, self.folder)
        self.version = _read_version(spark, self.folder, max(numbers)) if numbers else Version()

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def folders(self, table: str = "", parts: Collection[str] | None = None) -> list[str]:
        """Where the rows of a table lie, or those of some of its parts: plain Parquet folders."""
        of_table = self.version.tables.get(table, {})
        return [f"{self.folder}/{at}" for part, at in of_table.items() if parts is None or part in parts]

    def rows(self, table: str = "", schema=None, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts; none if it is not stored yet, for which a schema is needed."""
        folders = self.folders(table, parts)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(*folders)

    def write(
        self, df: DataFrame, table: str = "", part: Column | str = WHOLE, replaced: Iterable[str] | None = None
    ) -> int:
        """Write ``df`` as parts of a table and return its number of rows; ``commit`` makes them count.

        ``part`` says which part a row belongs to, as a column or as one name
        for all rows.  ``replaced`` lists the parts whose rows go, all by default.
        """
        observation = Observation("rows_written")
        rows = F.count(F.lit(1)).alias("rows")
        at = f"{DATA}/{uuid.uuid4().hex}"
        _written.setdefault(self.folder, set()).add(at)
        if isinstance(part, str):
            df.observe(observation, rows).write.parquet(f"{self.folder}/{at}")
            new = {part: at}
        else:
            # Rebalancing gathers the rows of a part and still splits one that is large.  Rows are counted
            # behind it, in the tasks that write them: steps before a shuffle may run again and count twice.
            dealt = df.withColumn(PART, part).hint("rebalance", PART).observe(observation, rows)
            dealt.write.partitionBy(PART).parquet(f"{self.folder}/{at}")
            found = [name for name in _names(self.spark, f"{self.folder}/{at}") if "=" in name]
            new = {name.split("=", 1)[1]: f"{at}/{name}" for name in found}
        old = self.version.tables.get(table, {})
        gone = set(old) if replaced is None else set(replaced)
        parts = {name: where for name, where in old.items() if name not in gone} | new
        self.version = replace(self.version, tables=self.version.tables | {table: parts})
        return rows_observed(observation)

    def take_parts(self, table: str, source: str, parts: Iterable[str]) -> None:
        """Make ``parts`` of the table ``source`` count for ``table`` as well, without copying them."""
        taken = {part: self.version.tables[source][part] for part in parts}
        self.version = replace(self.version, tables=self.version.tables | {table: self.version.tables.get(table, {}) | taken})

    def commit(self, keep: int | None = None) -> None:
        """Make all changes since the last version count, in one step.

        With ``keep``, data folders that this process wrote and that none of
        the last ``keep`` versions uses are removed.
        """
        self.version = replace(self.version, number=self.version.number + 1)
        name = f"{self.folder}/{VERSIONS}/{self.version.number:010d}.json"
        files, unfinished = _file_system(self.spark, f"{name}.{uuid.uuid4().hex}")
        stream = files.create(unfinished)
        stream.write(json.dumps(asdict(self.version)).encode())
        stream.close()
        if not files.rename(unfinished, _file_system(self.spark, name)[1]):
            raise OSError(f"could not store {name}")
        if keep is not None:
            own = _written.get(self.folder, set())
            for at in own & set(_unused_folders(self.spark, self.folder, keep)):
                files.delete(_file_system(self.spark, f"{self.folder}/{at}")[1], True)
                own.discard(at)


def _unused_folders(spark: SparkSession, store: str, keep: int) -> list[str]:
    numbers = sorted(_version_numbers(spark, store))[-max(keep, 1) :]
    used = {
        "/".join(at.split("/")[:2])
        for number in numbers for parts in _read_version(spark, store, number).tables.values() for at in parts.values()
    }
    return [at for name in _names(spark, f"{store}/{DATA}") if (at := f"{DATA}/{name}") not in used]


def unused_folders(spark: SparkSession, store: str, keep: int = 1) -> list[str]:
    """Data folders that none of the last ``keep`` versions of a store uses.

    Nothing is removed here: they belong to the owner of the store, who may
    delete them once nobody reads older versions and no write is under way.
    """
    return [f"{store.rstrip('/')}/{at}" for at in _unused_folders(spark, store.rstrip("/"), keep)]
