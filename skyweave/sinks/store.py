"""A folder of named tables whose replacements never overwrite what is being read.

Spark cannot overwrite a Parquet path that the same plan reads, and a merge must
read the table it replaces. Each replacement is therefore written to a new
numbered version folder; readers take the newest version whose write completed
(Spark's ``_SUCCESS`` marker), so a job killed mid-write leaves the previous
version current. Appends go into the current version. A store keeps the newest two
versions of those that it wrote itself, so a long run doesn't pile them up; versions
of earlier runs are never removed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyweave.sources.fs import child_dirs, exists, remove


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    def _versions(self, name: str) -> list[int]:
        """Numbers of all versions, finished or not."""
        found = child_dirs(self.spark, f"{self.root}/{name}")
        return sorted(int(d[2:]) for d in found if d.startswith("v=") and d[2:].isdigit())

    def current(self, name: str) -> str | None:
        paths = (f"{self.root}/{name}/v={number:08d}" for number in reversed(self._versions(name)))
        return next((path for path in paths if exists(self.spark, f"{path}/_SUCCESS")), None)

    def has(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} not found under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage.

        What a failed write left keeps its number, so a retry never meets it.
        """
        versions = self._versions(name)
        number = (versions[-1] + 1) if versions else 1
        path = f"{self.root}/{name}/v={number:08d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        made = self._made.setdefault(name, [])
        made.append(path)
        while len(made) > 2:
            remove(self.spark, made.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        path = self.current(name)
        if path is None:
            self.replace(name, df, partition_by)
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


class GrowingTable:
    """A stored table and the rows appended to it, read as one.

    The stored part stays where it is; ``store`` holds only what came later, as table ``name``.
    """

    def __init__(self, store: TableStore, name: str, stored: DataFrame):
        self.store, self.name, self.stored = store, name, stored

    def read(self) -> DataFrame:
        return self.stored.unionByName(self.store.read(self.name, self.stored.schema))

    def append(self, rows: DataFrame) -> None:
        self.store.append(self.name, rows.select(*self.stored.columns))


class PartitionedTable:
    """A Parquet table partitioned by date-like columns, merged one partition at a time.

    A merge computes the new contents of just the partitions its updates touch,
    stages them as a table version in ``staging`` (so the write below never reads
    the path it overwrites), and replaces those partitions with Spark's dynamic
    partition overwrite. Other partitions are never read or rewritten. If a job
    stops between the two steps, rerunning the merge recomputes the same staged rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str], staging: TableStore):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.staging = staging

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/_SUCCESS") or bool(
            [d for d in child_dirs(self.spark, self.path) if "=" in d])

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stored_values(self) -> set[str]:
        """Values of the first partition column that have a folder."""
        prefix = f"{self.partition_by[0]}="
        return {d[len(prefix):] for d in child_dirs(self.spark, self.path) if d.startswith(prefix)}

    def write_all(self, df: DataFrame) -> None:
        """Replace the whole table (used once, to create it)."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .partitionBy(*self.partition_by).parquet(self.path)

    def overwrite_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Stage ``df`` and make it the whole contents of the partitions it holds."""
        staged = self.staging.replace(name, df.select(*self.schema.fieldNames()))
        (staged.hint("rebalance", *self.partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by)
         .parquet(self.path))
        return staged
