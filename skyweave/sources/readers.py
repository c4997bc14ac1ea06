"""Readers for landed responses, stored tables and export runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave import schemas
from skyweave.sources.fs import child_dirs


def read_snapshots(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed aircraft responses as JSON lines with an explicit schema.

    Each state element reads back as text: JSON numbers keep their decimal form,
    booleans become 'true'/'false' and null stays NULL.
    """
    return spark.read.schema(schemas.STATE_SNAPSHOTS).json(path)


def read_weather(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed weather responses in their envelope; a nested payload is kept as JSON text."""
    return spark.read.schema(schemas.WEATHER_OBS).json(path)


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               where: Column | str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """A stored Parquet table with a projection and a predicate, both pushed to the scan."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def latest_run_id(spark: SparkSession, root: str, table: str) -> str:
    runs = [d.split("=", 1)[1] for d in child_dirs(spark, f"{root}/{table}")
            if d.startswith("run_id=")]
    if not runs:
        raise FileNotFoundError(f"no export run of {table!r} under {root}")
    return max(runs)


def read_latest_export(spark: SparkSession, root: str, table: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """One table of the newest export run (greatest ``run_id``, whatever the file times)."""
    run = latest_run_id(spark, root, table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{table}/run_id={run}")
