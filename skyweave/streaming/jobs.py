"""Streaming jobs built on ``foreachBatch`` with idempotent batch writes.

Each query keeps its progress in a checkpoint folder, so a restart resumes at
the first uncommitted micro-batch. A batch that is replayed after a failure
writes exactly what it wrote the first time: keyed appends skip keys already
stored, merges are recomputed from stored tables, and per-batch files are
overwritten under their batch id. Late rows need no watermark because no state
is evicted: every batch is merged against everything stored so far.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave import schemas
from skyweave.functions.columns import hour_text, is_valid_json, label_counts, ts_lit, utc_date_text
from skyweave.functions.grid import DEFAULT_GRID, HexGrid
from skyweave.operators.flatten import explode_state_vectors, states_with_cells
from skyweave.operators.joins import nearest_asof_join
from skyweave.operators.latest import latest_per_key, one_per_key
from skyweave.operators.merge import replace_payloads
from skyweave.sinks.store import PartitionedTable, TableStore

STATE_KEY = ["icao24", "ts"]
HIT_KEY = ["icao24", "ts", "cell"]


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or one ``<name>.parquet`` file, read as a stream of arriving files."""
    if path.endswith(".parquet"):
        # A file stream source needs a folder or a glob; this glob matches just that file.
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         name: str) -> None:
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


# --- states ingest ----------------------------------------------------------------------------

STATES_PARTITIONED = T.StructType(schemas.FLIGHT_STATES.fields + [
    T.StructField("dt", T.StringType()), T.StructField("hour", T.StringType())])


def stream_states_ingest(spark: SparkSession, snapshots: DataFrame, root: str,
                         grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Flatten arriving snapshots into the keyed states table, partitioned by dt and hour.

    Per batch: flatten and keep one row per (icao24, ts), the greatest by its other
    columns, together with the stored rows of the hours that the batch touches. Only
    these hours are read and rewritten. The greatest row wins whatever the order of
    arrival, so neither batch boundaries nor replays matter. Returns the final states table.
    """
    store = TableStore(spark, f"{root}/tables")
    states = PartitionedTable(spark, f"{root}/states", STATES_PARTITIONED, ["dt", "hour"], store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = states_with_cells(explode_state_vectors(batch.filter(F.col("time").isNotNull())), grid)
        rows = store.replace("states_batch", flat.withColumn("dt", utc_date_text("ts")).withColumn("hour", hour_text("ts")))
        hours = [r["h"] for r in rows.select(F.concat("dt", "hour").alias("h")).distinct().collect()]
        if not hours:
            return
        stored = states.read().filter(F.concat("dt", "hour").isin(hours))
        states.overwrite_partitions(one_per_key(stored.unionByName(rows), STATE_KEY), "states_merged")

    _run(snapshots, f"{root}/checkpoint", handle, "states_ingest")
    return states.read().select(*schemas.column_names(schemas.FLIGHT_STATES))


# --- latest weather ---------------------------------------------------------------------------

NEWEST_RAW = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def stream_latest_weather(spark: SparkSession, raw: DataFrame, start: DataFrame, root: str,
                          as_of: datetime) -> DataFrame:
    """Keep the latest-weather table current as raw observations arrive, known cells only.

    A small table holds the newest raw row per known cell seen so far (NULL times
    last, ties to the greatest payload); each batch folds into it with the same
    ordering, which is associative, so batch boundaries and replays do not matter.
    The latest table is then the starting table updated by each cell's newest row
    when that row's payload is valid JSON. Returns the final latest table.
    """
    store = TableStore(spark, f"{root}/tables")
    if not store.has("start"):
        store.replace("start", start.select(*schemas.column_names(schemas.CELL_WEATHER)))
        store.replace("newest_raw", spark.createDataFrame([], NEWEST_RAW))
        store.replace("weather_latest", store.read("start"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = store.read("start")
        rows = batch.select("cell", "fetched_at", "payload").join(known.select("cell"), "cell",
                                                                  "left_semi")
        seen = store.read("newest_raw", NEWEST_RAW)
        newest = store.replace("newest_raw",
                               latest_per_key(seen.unionByName(rows), "cell", "fetched_at"))
        updates = newest.filter(F.col("payload").isNotNull() & is_valid_json("payload")) \
            .select("cell", F.coalesce(F.col("fetched_at"), ts_lit(as_of)).alias("fetched_at"),
                    "payload")
        store.replace("weather_latest", replace_payloads(known, updates))

    _run(raw, f"{root}/checkpoint", handle, "latest_weather")
    return store.read("weather_latest")


# --- hourly hits ------------------------------------------------------------------------------

ARRIVALS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cell", T.StringType()),
    T.StructField("weather", T.StringType()),
])

STREAM_HITS = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cell", T.StringType()),
    T.StructField("weather_ts", T.TimestampType()),
    T.StructField("weather", T.StringType()),
    T.StructField("weather_kind", T.StringType()),
])


STREAM_HITS_BY_DAY = T.StructType(STREAM_HITS.fields + [T.StructField("dt", T.StringType())])
ARRIVALS_BY_DAY = T.StructType(ARRIVALS.fields + [T.StructField("day", T.StringType())])


def _bucket(ts: str, width_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / width_us)


def stream_hourly_hits(spark: SparkSession, states: DataFrame, history: DataFrame, root: str,
                       tolerance: timedelta = timedelta(minutes=15),
                       bucket: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Continuously match arriving states to the nearest same-cell weather within ``tolerance``.

    Both streams are unioned into one arrival stream. Each batch is stored under
    its batch id and UTC day, then the (cell, time bucket) groups it touches are
    recomputed exactly from everything stored on the days within the tolerance, and
    the results replace their keys in the date-partitioned hits table (only the
    touched dates are rewritten). A nearer observation arriving late therefore
    replaces an earlier match, and a late state finds observations that came
    before it. Returns the hits table.
    """
    store = TableStore(spark, f"{root}/tables")
    hits = PartitionedTable(spark, f"{root}/hits", STREAM_HITS_BY_DAY, ["dt"], store)
    seen_root = f"{root}/arrivals"
    width = int(bucket.total_seconds() * 1_000_000)
    tol = int(tolerance.total_seconds() * 1_000_000)

    s = states.filter(F.col("cell").isNotNull() & F.col("ts").isNotNull()).select(
        F.lit("state").alias("kind"), "icao24", "callsign", "ts", "lat", "lon", "cell",
        F.lit(None).cast("string").alias("weather"))
    o = history.filter(F.col("cell").isNotNull() & F.col("fetched_at").isNotNull()).select(
        F.lit("obs").alias("kind"), F.lit(None).cast("string").alias("icao24"),
        F.lit(None).cast("string").alias("callsign"), F.col("fetched_at").alias("ts"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        "cell", "weather")
    arrivals = s.unionByName(o)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Arrivals are kept by batch and UTC day; a replayed batch overwrites its own folder.
        batch.withColumn("day", utc_date_text("ts")).write.mode("overwrite").partitionBy("day") \
            .parquet(f"{seen_root}/batch={batch_id:010d}")
        fresh = spark.read.schema(ARRIVALS_BY_DAY).parquet(f"{seen_root}/batch={batch_id:010d}")
        # Matches can only change on days within the tolerance of an arrival.
        near = fresh.select(F.explode(F.array(utc_date_text(F.col("ts") - F.expr(f"INTERVAL {tol} MICROSECONDS")),
                                              utc_date_text(F.col("ts") + F.expr(f"INTERVAL {tol} MICROSECONDS")))
                                      ).alias("day")).distinct()
        days = [r["day"] for r in near.collect()]
        if not days:
            return
        everything = spark.read.schema(ARRIVALS_BY_DAY).parquet(seen_root) \
            .filter(F.col("day").isin(days))
        # Buckets whose matches can change: those of new states, and those within
        # the tolerance of new observations.
        touched = fresh.select(
            "cell", F.explode(F.sequence(F.floor((F.unix_micros("ts") - tol) / width),
                                         F.floor((F.unix_micros("ts") + tol) / width))).alias("_b"),
            "kind").filter((F.col("kind") == "obs") | (F.col("_b") == _bucket("ts", width))) \
            .select("cell", "_b").distinct()
        left = everything.filter(F.col("kind") == "state").withColumn("_b", _bucket("ts", width)) \
            .join(touched, ["cell", "_b"], "left_semi") \
            .select("icao24", "callsign", "ts", "cell")
        right = everything.filter(F.col("kind") == "obs") \
            .join(touched.select("cell").distinct(), "cell", "left_semi") \
            .select("cell", F.col("ts").alias("fetched_at"), "weather")
        matched = nearest_asof_join(left, right, tolerance=tolerance, bucket=bucket,
                                    dedupe_on=["icao24", "ts"])
        rows = matched.select("icao24", "ts", "cell", "weather_ts", "weather",
                              label_counts("weather").alias("weather_kind"))
        rows = store.replace("hits_batch", rows.withColumn("dt", utc_date_text("ts")))
        touched_days = [r["dt"] for r in rows.select("dt").distinct().collect()]
        if not touched_days:
            return
        current = hits.read().filter(F.col("dt").isin(touched_days))
        kept = current.join(rows.select(*HIT_KEY), HIT_KEY, "left_anti")
        hits.overwrite_partitions(kept.unionByName(rows), "hits_merged")

    _run(arrivals, f"{root}/checkpoint", handle, "hourly_hits")
    return hits.read().drop("dt")
