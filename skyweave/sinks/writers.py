"""Parquet writers and bulk loads."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet that creates the folder and replaces what was there."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str] = ()) -> None:
    """Hive-style ``col=value/`` folders, replacing only the partitions present in ``df``.

    Rows are gathered by the partition columns, and adaptive execution splits what is
    too large for one task, so a busy hour is written by several. With no columns this
    is :func:`write_parquet`.
    """
    if not cols:
        write_parquet(df, path)
        return
    (df.hint("rebalance", *cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a stored table; an empty input adds no rows."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def counted_write(df: DataFrame, write: Callable[[DataFrame], None], name: str = "rows") -> int:
    """Run ``write`` on ``df`` and return the rows written, counted during the same pass."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def load_documents(df: DataFrame, target: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None,
                   drop_existing: bool = True) -> int:
    """Bulk-load documents with an optional map-or-drop hook; returns the count loaded.

    ``drop_existing`` replaces the target's contents, otherwise rows are appended.
    """
    out = transform(df) if transform is not None else df
    mode = "overwrite" if drop_existing else "append"
    return counted_write(out, lambda d: d.write.mode(mode).parquet(target))
