"""Database tables that jobs replace, append to and read back.

Two stores share one interface. ``CatalogTables`` keeps tables in a Spark catalog database,
stored as parquet in a shared folder; it needs nothing beyond Spark. ``JdbcTables`` writes to an
external database such as MySQL over JDBC; the driver jar must be on the classpath.

Replacing a table keeps its definition: rows are cast to the declared columns. ``CatalogTables``
writes them to a new folder, and only when all of them are there does the table move to it. Readers
see the old rows or the new ones, never a mixture, and a write that fails changes nothing. A database
replaces the rows with TRUNCATE. Writing the same rows twice gives the same table, not doubled rows.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class TableStore(Protocol):
    """What the jobs need from a place that holds named tables."""

    def replace(self, df: DataFrame, name: str, schema: StructType | None = None) -> None: ...

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None: ...

    def read(self, name: str, split_by: str | None = None, low: int = 0, high: int = 0, parts: int = 1) -> DataFrame: ...

    def create(self, name: str, schema: StructType, partition_by: list[str] | None = None) -> None: ...


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, in its order and types, taken by name from ``df``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def range_conditions(column: str, low: int, high: int, parts: int) -> list[str]:
    """SQL conditions that cut a table at ``parts`` - 1 values from ``low`` to ``high``.

    Every row meets exactly one of them, also below ``low``, above ``high`` or with NULL in the column.
    """
    name = _checked(column)
    cuts = sorted({low + (high - low) * i // parts for i in range(1, parts)})
    if not cuts:
        return ["1 = 1"]
    between = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"({name} < {cuts[0]} OR {name} IS NULL)", *between, f"{name} >= {cuts[-1]}"]


class CatalogTables:
    """Parquet tables of one Spark catalog database, kept under ``location``.

    A replaced table's rows lie in numbered folders, of which the catalogue names the current one. A
    catalogue that doesn't outlive its process finds it again: it is the last one that was written to
    its end. Folders that this object wrote are removed once two newer ones exist; those of earlier
    runs stay. One process at a time may write to a table.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self._written: dict[str, list[str]] = {}
        self.database = _checked(database)
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_checked(name)}`"

    def create(self, name: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Declare the table if it does not exist yet; an existing one keeps its definition."""
        if self.exists(name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = ""
        if partition_by:
            partitioned = " PARTITIONED BY (" + ", ".join(f"`{_checked(c)}`" for c in partition_by) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING parquet{partitioned} "
            f"LOCATION '{self._current_folder(name)}'"
        )

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """The numbered folders of a table, oldest first, and whether each was written to its end."""
        fs, path = self._folder(f"{self.location}/{_checked(name)}.versions")
        if not fs.exists(path):
            return []
        folders = sorted(status.getPath().toString() for status in fs.listStatus(path))
        return [(folder, fs.exists(self._folder(f"{folder}/_SUCCESS")[1])) for folder in folders]

    def _folder(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _current_folder(self, name: str) -> str:
        whole = [folder for folder, ended in self._versions(name) if ended]
        return whole[-1] if whole else f"{self.location}/{_checked(name)}"

    def schema(self, name: str) -> StructType:
        return self.spark.table(self.qualified(name)).schema

    def replace(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Replace the table's rows with ``df`` in one step; the definition stays.

        ``df`` may read the table itself. If the write fails, the table keeps its rows.
        """
        self.create(name, schema or df.schema)
        versions = self._versions(name)
        number = int(versions[-1][0].rsplit("/", 1)[1]) + 1 if versions else 1
        folder = f"{self.location}/{name}.versions/{number:010d}"
        conform(df, self.schema(name)).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
        written = self._written.setdefault(name, [])
        written.append(folder)
        # The version before may still have readers.
        while len(written) > 2:
            fs, path = self._folder(written.pop(0))
            fs.delete(path, True)

    def replace_partitions(self, df: DataFrame, name: str, schema: StructType, partition_by: list[str]) -> None:
        """Replace only the partitions ``df`` has rows for; all other partitions stay.

        ``df`` must not read the partitions it replaces; cut its lineage first (checkpoint).
        """
        self.create(name, schema, partition_by)
        rows = conform(df, self.schema(name))
        # insertInto ignores a per-write overwrite mode; the setting of the session that runs the
        # write applies (inside a stream's batch writer that is the stream's own session).
        key = "spark.sql.sources.partitionOverwriteMode"
        session = rows.sparkSession
        before = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            rows.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            session.conf.set(key, before)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        self.create(name, schema or df.schema)
        conform(df, self.schema(name)).write.insertInto(self.qualified(name), overwrite=False)

    def read(self, name: str, split_by: str | None = None, low: int = 0, high: int = 0, parts: int = 1) -> DataFrame:
        """The whole table, or the same rows as ``parts`` scans of ranges of ``split_by``.

        ``low`` and ``high`` only set where the ranges are cut; every row comes exactly once. A table
        that doesn't exist is an error.
        """
        # Files written since the table was last read must be listed again.
        self.spark.catalog.refreshTable(f"{self.database}.{_checked(name)}")
        table = self.spark.table(self.qualified(name))
        if split_by is None:
            return table
        return reduce(DataFrame.unionAll, [table.where(c) for c in range_conditions(split_by, low, high, parts)])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_checked(name)}")


class JdbcTables:
    """Tables of an external database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def replace(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Overwrite with TRUNCATE, so the table's definition and grants stay.

        The rows are worked out before, since they may come from the table itself. Readers can find the
        table empty for a moment, and a database that fails in between leaves it so.
        """
        rows = (conform(df, schema) if schema is not None else df).checkpoint()
        props = {**self.properties, "truncate": "true"}
        rows.write.jdbc(self.url, _checked(name), mode="overwrite", properties=props)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        rows = conform(df, schema) if schema is not None else df
        rows.write.jdbc(self.url, _checked(name), mode="append", properties=self.properties)

    def read(self, name: str, split_by: str | None = None, low: int = 0, high: int = 0, parts: int = 1) -> DataFrame:
        """The whole table, by one task, or by ``parts`` tasks that share the values of ``split_by``.

        ``low`` and ``high`` only set where the ranges are cut; every row comes exactly once. A table
        that doesn't exist, or a database that can't be reached, is an error.
        """
        if split_by is None:
            return self.spark.read.jdbc(self.url, _checked(name), properties=self.properties)
        conditions = range_conditions(split_by, low, high, parts)
        return self.spark.read.jdbc(self.url, _checked(name), predicates=conditions, properties=self.properties)

    def create(self, name: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Create the table with ``schema`` if it does not exist; partitioning is left to the database."""
        empty = self.spark.createDataFrame([], schema)
        empty.write.jdbc(self.url, _checked(name), mode="ignore", properties=self.properties)
