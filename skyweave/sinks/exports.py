"""Curated exports: run-stamped snapshots and hourly hit partitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyweave import schemas
from skyweave.operators.flatten import with_time_partitions, within_lookback
from skyweave.sinks.writers import counted_write


def run_id_for(as_of: datetime) -> str:
    """Export run id: the run time as ``yyyyMMdd_HHmmss``."""
    return as_of.strftime("%Y%m%d_%H%M%S")


EXPORT_SUMMARY = "table_name string, run_id string, rows bigint"


def export_curated(latest: DataFrame, root: str, as_of: datetime,
                   history: DataFrame | None = None, hits: DataFrame | None = None,
                   history_window: timedelta = timedelta(days=1)) -> DataFrame:
    """Write latest weather, the last day of history and all hits under one run folder.

    Each table goes to ``<root>/<table>/run_id=<run_id>``; a rerun with the same
    ``as_of`` replaces that run only. Returns the rows written per table.
    """
    run_id = run_id_for(as_of)
    parts: list[tuple[str, DataFrame]] = [("weather_latest", latest)]
    if history is not None:
        parts.append(("weather_history",
                      within_lookback(history, "fetched_at", as_of, history_window,
                                      inclusive=False)))
    if hits is not None:
        parts.append(("hits", hits))
    summary = []
    for name, df in parts:
        path = f"{root}/{name}/run_id={run_id}"
        n = counted_write(df, lambda d, p=path: d.write.mode("overwrite").parquet(p))
        summary.append((name, run_id, n))
    return latest.sparkSession.createDataFrame(summary, EXPORT_SUMMARY)


RECENT_HITS = T.StructType(schemas.FLIGHT_HITS.fields + [
    T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())])


def export_recent_hits(hits: DataFrame, root: str, as_of: datetime,
                       lookback: timedelta = timedelta(minutes=60)) -> DataFrame:
    """Export recent hits by each row's UTC date and hour; write nothing when empty.

    Range partitioning on (date, hour, ts) spreads a busy hour over several tasks,
    and each written file is sorted by time. Returns the folder read back.
    """
    spark: SparkSession = hits.sparkSession
    rows = with_time_partitions(within_lookback(hits, "ts", as_of, lookback), "ts", typed=True)
    if rows.isEmpty():
        return spark.createDataFrame([], RECENT_HITS)
    (rows.repartitionByRange("date", "hour", "ts").sortWithinPartitions("date", "hour", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "hour").parquet(root))
    return spark.read.schema(RECENT_HITS).parquet(root)
