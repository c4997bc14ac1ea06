"""Newest row per key, and one representative row per key.

Where several rows qualify, the greatest of them by their remaining columns is
taken, so reruns and re-partitionings always choose the same row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.session import run_folder


def latest_per_key(df: DataFrame, key: str, order: str, keys: DataFrame | None = None,
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The whole newest row for each key; NULL ``order`` values rank last.

    The newest time of each key comes first, from a scan of two columns. It is stored
    in the shared folder, so Spark knows its size and broadcasts it only if it is small;
    whole rows then stay where they are, but for those of the newest times. Ties are
    settled among these: by ``tiebreak``, if given, then by the remaining columns. With
    ``keys`` only those keys are kept (a semi-join; an empty set gives no rows).
    """
    if keys is not None:
        df = df.join(keys.select(key), key, "left_semi")
    path = f"{run_folder(df.sparkSession, 'newest')}/times"
    df.groupBy(F.col(key).alias("_k")).agg(F.max(order).alias("_t")).write.parquet(path)
    times = df.sparkSession.read.parquet(path)
    newest = df.join(times, F.col(key).eqNullSafe(F.col("_k")) & F.col(order).eqNullSafe(F.col("_t")), "left_semi")
    others = [F.col(c) for c in df.columns if c not in (key, order)]
    first = Window.partitionBy(key).orderBy(F.desc(F.struct(*tiebreak, *others))) if others or tiebreak else None
    if first is None:
        return newest.distinct()
    return newest.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")


def aircraft_ids(states: Column) -> Column:
    """The snapshot's aircraft ids joined by commas, a readable tiebreak between snapshots."""
    return F.array_join(F.transform(states, lambda s: F.coalesce(s.getField("icao24"), F.lit(""))),
                        ",")


def latest_snapshots(snapshots: DataFrame, key: str = "region_code", order: str = "t") -> DataFrame:
    """Newest snapshot per region before flattening; NULL regions form one group.

    Snapshots of one region and time are told apart by their aircraft ids first.
    """
    return latest_per_key(snapshots, key, order, tiebreak=[aircraft_ids(F.col("states"))])


def one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the remaining columns, in column order."""
    key = list(key)
    cols = df.columns
    others = [c for c in cols if c not in key]
    if not others:
        return df.dropDuplicates(key)
    folded = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_r"))
    return folded.select(*[F.col(c) if c in key else F.col("_r").getField(c).alias(c) for c in cols])
