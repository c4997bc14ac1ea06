"""End-to-end jobs: each composes operators into one lazy plan per written table.

Jobs take the current tables as DataFrames and write what they produce through a
:class:`~skyweave.sinks.store.TableStore`, so a job reads stable inputs and its
outputs become new table versions. Every time-dependent step takes ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave import schemas
from skyweave.functions.columns import (
    is_valid_json,
    payload_attributes,
    read_payload,
    ts_lit,
    utc_date,
    utc_date_text,
)
from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_of
from skyweave.operators.aggregates import (
    active_cells,
    aircraft_per_snapshot,
    cell_assignment_stats,
    refresh_queue,
)
from skyweave.operators.conditions import KELVIN_OFFSET, unusable_reason
from skyweave.operators.conditions import curate_weather as typed_conditions
from skyweave.operators.flatten import (
    curate_cities,
    explode_state_records,
    explode_state_vectors,
    fresh_weather,
    payload_updates,
    states_with_cells,
    with_document_id,
    with_time_partitions,
)
from skyweave.operators.geo import assign_cells, first_tiles
from skyweave.operators.joins import (
    nearest_asof_join,
    nearest_times,
    observe_cells,
    stale_active_cells,
)
from skyweave.operators.latest import latest_per_key, latest_snapshots, one_per_key
from skyweave.operators.maintenance import expire_rows
from skyweave.operators.merge import new_keys_only, replace_payloads, seed_cells, upsert_cities, \
    upsert_hits
from skyweave.operators.traffic import daily_weather
from skyweave.session import run_folder
from skyweave.sinks.store import GrowingTable, PartitionedTable, TableStore
from skyweave.operators.reports import condition_counts, temperature_histogram
from skyweave.sinks.writers import counted_write, write_partitioned
from skyweave.sources import read_json_array, read_latest_export

STATE_KEY = ["icao24", "ts"]
HIT_KEY = ["icao24", "ts", "cell"]


def with_partition_text(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``dt`` (yyyy-MM-dd) and two-digit ``hour`` text of a UTC timestamp."""
    return with_time_partitions(df, ts_col)


def weather_attributes(hits: DataFrame, payload: str = "weather") -> DataFrame:
    """Fill typed ``weather_kind`` and ``weather_temp_k`` from the payload, which is read once."""
    kind, temp = payload_attributes("_read")
    return hits.withColumn("_read", read_payload(payload)).withColumn("weather_kind", kind) \
        .withColumn("weather_temp_k", temp).drop("_read")


# --- cities and cells -------------------------------------------------------------------------

@dataclass
class CityCellsResult:
    cities: DataFrame
    latest: DataFrame
    stats: DataFrame
    documents: int


def build_city_cells(docs: DataFrame, cities: DataFrame, latest: DataFrame, store: TableStore,
                     grid: HexGrid = DEFAULT_GRID) -> CityCellsResult:
    """City documents -> curated cities with cells -> newly seeded latest-weather cells."""
    loaded = store.replace("city_docs", with_document_id(docs))
    documents = loaded.count()
    merged = upsert_cities(cities, curate_cities(loaded))
    merged = assign_cells(merged, grid=grid, keep_previous=True)
    stats = cell_assignment_stats(merged, grid=grid)
    cities_out = store.replace("cities", merged)
    latest_out = store.replace("weather_latest", seed_cells(latest, cities_out))
    return CityCellsResult(cities_out, latest_out, stats, documents)


# --- weather refresh and sync -----------------------------------------------------------------

def refresh_stale_weather(latest: DataFrame, raw: DataFrame, feed: DataFrame, as_of: datetime,
                          max_age: timedelta = timedelta(minutes=30), batch: int = 500,
                          limit: int = 900, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Stale cells within today's budget, each with one landed observation as a raw row.

    ``feed`` is the landed responses (raw weather rows); cells without an answer are
    skipped and use no budget.
    """
    plan = refresh_queue(latest, raw, as_of, max_age, batch, limit)
    return observe_cells(plan, feed, as_of, grid=grid)


def sync_latest_weather(raw: DataFrame, latest: DataFrame, as_of: datetime) -> DataFrame:
    """Newest raw observation of each known cell into the latest-weather table.

    When the newest payload is NULL or not valid JSON the cell keeps its stored
    values; there is no fallback to an older observation. Unknown cells are never
    added, and the newest observation wins even when older than the stored time.
    """
    newest = latest_per_key(raw.select("cell", "fetched_at", "payload"), "cell", "fetched_at",
                            keys=latest)
    return replace_payloads(latest, payload_updates(newest, as_of).filter(is_valid_json("payload")))


def raw_weather(store: TableStore, stored: DataFrame) -> GrowingTable:
    """The raw weather table: the stored observations and those that refreshes appended in ``store``."""
    return GrowingTable(store, "weather_raw_appended", stored)


def drain_stale_weather(latest: DataFrame, raw: DataFrame, feed: DataFrame, as_of: datetime,
                        store: TableStore, max_age: timedelta = timedelta(minutes=30),
                        batch: int = 500, limit: int = 900,
                        grid: HexGrid = DEFAULT_GRID) -> tuple[DataFrame, int]:
    """Refresh and sync stale cells round after round at one run time.

    ``raw`` is the stored raw table; each round's rows are appended to it (see
    :func:`raw_weather`), count towards the budget, and go into the rewritten latest
    table, so every round starts from stored tables and the plan's lineage stays short. Stops after a round that appends nothing (budget spent, queue empty or
    no answers left). Every appending round spends at least one fetch of the day's
    ``limit``, so there are at most ``limit`` such rounds. Returns the final latest
    table and the number of rounds that appended rows.
    """
    current, table, rounds = store.replace("weather_latest", latest), raw_weather(store, raw), 0
    while True:
        plan = refresh_queue(current, table.read(), as_of, max_age, batch, limit)
        rows = store.replace("weather_round", observe_cells(plan, feed, as_of, grid=grid))
        if rows.isEmpty():
            break
        table.append(rows)
        current = store.replace("weather_latest", replace_payloads(current, rows))
        rounds += 1
    return current, rounds


def refresh_active_cells(states: DataFrame, latest: DataFrame, feed: DataFrame, as_of: datetime,
                         store: TableStore, raw_export: str | None = None,
                         lookback: timedelta = timedelta(minutes=20),
                         max_age: timedelta = timedelta(minutes=45), cap: int = 250,
                         grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Refresh weather only where aircraft are, with one timestamp shared by every write.

    Writes, in order: latest weather (so history never points at a missing cell),
    history rows, raw rows, and optionally the raw rows as hourly Parquet.
    Returns the history rows.
    """
    stale = stale_active_cells(active_cells(states, as_of, lookback, cap), latest, as_of, max_age)
    raw_rows = store.replace("active_refresh",
                             observe_cells(stale, feed, as_of, grid=grid)
                             .withColumn("units", F.lit(None).cast("string"))
                             .withColumn("source", F.lit(None).cast("string")))
    history_rows = raw_rows.select("cell", "fetched_at", F.col("payload").alias("weather"))
    store.replace("weather_latest", replace_payloads(latest, raw_rows))
    store.append("weather_history", history_rows)
    raw_weather(store, feed).append(raw_rows)
    if raw_export is not None:
        write_partitioned(with_partition_text(raw_rows, "fetched_at"), raw_export, ["dt", "hour"])
    return history_rows


# --- aircraft states --------------------------------------------------------------------------

def recent_state_rows(snapshots: DataFrame, as_of: datetime,
                      lookback: timedelta = timedelta(minutes=20),
                      grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Distinct (icao24, ts) states with cells from snapshots taken since ``as_of - lookback``."""
    since = int((as_of - lookback).timestamp())
    recent = snapshots.filter(F.col("time").isNotNull() & (F.col("time") >= F.lit(since)))
    return one_per_key(states_with_cells(explode_state_vectors(recent), grid), STATE_KEY)


def load_recent_states(snapshots: DataFrame, as_of: datetime, store: TableStore,
                       export: str | None = None, lookback: timedelta = timedelta(minutes=20),
                       grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Last minutes of snapshots -> keyed states with cells -> states table and hourly Parquet.

    Only keys missing from the states table are appended, so a rerun adds nothing;
    the hourly export replaces just the hours this batch touches.
    """
    batch = store.replace("states_batch", recent_state_rows(snapshots, as_of, lookback, grid))
    earliest = batch.agg(F.min(F.unix_micros("ts"))).first()[0]
    # Only stored states at or after the batch's earliest time can share its keys;
    # the bound is a literal, so it reaches the Parquet scan as a pushed filter.
    existing = store.read("states", schemas.FLIGHT_STATES)
    if earliest is not None:
        existing = existing.filter(F.col("ts") >= F.timestamp_micros(F.lit(earliest)))
    store.append("states", new_keys_only(batch, existing, STATE_KEY))
    if export is not None:
        write_partitioned(with_partition_text(batch, "ts"), export, ["dt", "hour"])
    return batch


# --- flight-weather hits ----------------------------------------------------------------------

def snapshot_hit_rows(snapshots: DataFrame, latest: DataFrame, as_of: datetime,
                      max_age: timedelta = timedelta(minutes=60),
                      grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Hits from the newest keyed snapshot per region joined to fresh cell weather."""
    states = explode_state_records(latest_snapshots(snapshots))
    return hits_from_positions(states.withColumnRenamed("t", "ts"), latest, as_of, max_age, grid)


def hits_from_positions(positions: DataFrame, latest: DataFrame, as_of: datetime,
                        max_age: timedelta = timedelta(minutes=60),
                        grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Positions (icao24, callsign, ts, lat, lon) on the grid, joined to fresh weather.

    Invalid positions are dropped. One row per (icao24, ts, cell): the greatest
    position of that key, and its greatest non-NULL callsign when there is one.
    """
    placed = positions.withColumn("cell", cell_of("lat", "lon", grid)).filter(
        F.col("cell").isNotNull())
    per_key = placed.groupBy(*HIT_KEY).agg(
        F.max(F.struct("lat", "lon")).alias("_p"), F.max("callsign").alias("callsign"))
    fresh = fresh_weather(latest, as_of, max_age).select(
        "cell", F.col("last_updated").alias("weather_ts"), "weather")
    return per_key.join(fresh, "cell", "inner").select(
        "icao24", "callsign", "ts", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"),
        "cell", "weather_ts", "weather")


HITS_BY_DAY = T.StructType(schemas.FLIGHT_HITS.fields + [T.StructField("dt", T.StringType())])


def hits_table(store: TableStore) -> PartitionedTable:
    """The hits table of a store, partitioned by the UTC date of ``ts``."""
    return PartitionedTable(store.spark, f"{store.root}/hits_by_day", HITS_BY_DAY, ["dt"], store)


def _on_days(rows: DataFrame, days: list[str]) -> DataFrame:
    """Rows whose ``ts`` falls on these UTC dates; the range they span reaches the scan as a filter."""
    first, last = (datetime.fromisoformat(day) for day in (min(days), max(days)))
    spanned = rows.filter((F.col("ts") >= ts_lit(first)) & (F.col("ts") < ts_lit(last + timedelta(days=1))))
    return spanned.filter(utc_date_text("ts").isin(days))


def read_hits(store: TableStore, existing: DataFrame | None = None) -> DataFrame:
    """All hits: the store's days, and those of ``existing`` that no merge has touched yet."""
    table = hits_table(store)
    stored = table.read().drop("dt")
    if existing is None:
        return stored
    untouched = F.col("ts").isNull() | ~utc_date_text("ts").isin(list(table.stored_values()))
    return stored.unionByName(existing.filter(untouched))


def merge_hits(store: TableStore, new_hits: DataFrame, existing: DataFrame | None = None,
               typed: bool = False) -> DataFrame:
    """Upsert hits into the date-partitioned hits table, rewriting only touched dates.

    ``existing`` holds hits from before there was such a table; a date is taken from it
    when a merge first touches that date, and no other date is read. :func:`read_hits`
    gives both. ``new_hits`` should be stored rows, as it is read twice; ``typed`` says
    that they have their weather attributes already. Returns the merged rows of the
    touched dates.
    """
    table = hits_table(store)
    updates = (new_hits if typed else weather_attributes(new_hits)).select(*schemas.column_names(schemas.FLIGHT_HITS)) \
        .withColumn("dt", utc_date_text("ts"))
    days = [r["dt"] for r in updates.select("dt").distinct().collect()]
    if not days:
        return updates
    target = table.read().filter(F.col("dt").isin(days)).drop("dt")
    unseen = [day for day in days if day not in table.stored_values()]
    if existing is not None and unseen:
        target = target.unionByName(_on_days(existing, unseen))
    merged = upsert_hits(target, updates.drop("dt")).withColumn("dt", utc_date_text("ts"))
    return table.overwrite_partitions(merged, "hits_merged")


def build_snapshot_hits(snapshots: DataFrame, latest: DataFrame, as_of: datetime,
                        store: TableStore, existing: DataFrame | None = None,
                        max_age: timedelta = timedelta(minutes=60),
                        grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Newest keyed snapshot per region -> fresh-weather hits -> upserted into the hits table."""
    rows = store.replace("snapshot_hits", snapshot_hit_rows(snapshots, latest, as_of, max_age, grid))
    merge_hits(store, rows, existing)
    return rows


def hourly_hit_rows(states: DataFrame, history: DataFrame, as_of: datetime,
                    lookback: timedelta = timedelta(hours=1),
                    weather_lookback: timedelta = timedelta(hours=2),
                    tolerance: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Each state of the last hour matched to the nearest same-cell weather, labelled."""
    recent = states.filter((F.col("ts") >= ts_lit(as_of - lookback)) & F.col("cell").isNotNull()) \
        .select("icao24", "callsign", "ts", "lat", "lon", "cell")
    obs = history.filter(F.col("fetched_at") >= ts_lit(as_of - weather_lookback)) \
        .select("cell", "fetched_at", "weather")
    matched = nearest_asof_join(recent, obs, tolerance=tolerance, dedupe_on=["icao24", "ts"])
    return weather_attributes(matched).select(*schemas.column_names(schemas.FLIGHT_HITS))


def build_hourly_hits(states: DataFrame, history: DataFrame, as_of: datetime, store: TableStore,
                      export: str | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Hourly as-of hits -> merged into the hits table -> hourly Parquet."""
    rows = store.replace("hourly_hits", hourly_hit_rows(states, history, as_of))
    merge_hits(store, rows, existing, typed=True)
    if export is not None:
        write_partitioned(with_partition_text(rows, "ts"), export, ["dt", "hour"])
    return rows


def missed_hit_rows(states: DataFrame, history: DataFrame, raw: DataFrame,
                    tolerance: timedelta = timedelta(minutes=15)) -> DataFrame:
    """States without stored history near them, matched to the nearest raw observation instead."""
    placed = states.filter(F.col("cell").isNotNull()).select("icao24", "callsign", "ts", "lat", "lon", "cell")
    answered = nearest_times(placed.select(F.col("cell").alias("_k"), F.col("ts").alias("_t")),
                             history.filter(F.col("cell").isNotNull()).select(F.col("cell").alias("_k"), F.col("fetched_at").alias("_t")),
                             tolerance, bucket=2 * tolerance)
    missed = placed.join(answered, (F.col("cell") == F.col("_k")) & (F.col("ts") == F.col("_t")), "left_anti")
    seen = raw.filter(is_valid_json("payload")).select("cell", "fetched_at", F.col("payload").alias("weather"), "units")
    hits = weather_attributes(nearest_asof_join(missed, seen, right_cols=("weather", "units"), tolerance=tolerance,
                                                dedupe_on=["icao24", "ts"]))
    kelvin = F.when(F.coalesce("units", F.lit("standard")) == "standard", F.col("weather_temp_k")) \
        .when(F.col("units") == "metric", F.col("weather_temp_k") + KELVIN_OFFSET)
    return hits.withColumn("weather_temp_k", kelvin).select(*schemas.column_names(schemas.FLIGHT_HITS))


def recover_missed_hits(states: DataFrame, history: DataFrame, raw: DataFrame, store: TableStore,
                        existing: DataFrame | None = None) -> DataFrame:
    """Hits that the history doesn't give, found in the raw weather and merged into the hits table."""
    rows = store.replace("missed_hits", missed_hit_rows(states, history, raw))
    merge_hits(store, rows, existing, typed=True)
    return rows


def curate_weather(raw: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Raw weather as a typed table, and the rows that can't be used in another, each with its reason."""
    judged = raw.withColumn("reason", unusable_reason())
    aside = store.replace("weather_quarantine", judged.filter(F.col("reason").isNotNull()))
    return store.replace("weather_conditions", typed_conditions(judged.filter(F.col("reason").isNull()).drop("reason"))), aside


# --- retention --------------------------------------------------------------------------------

def expire_table(store: TableStore, name: str, df: DataFrame, ts_col: str, as_of: datetime,
                 keep: timedelta) -> tuple[DataFrame, int]:
    """Rewrite a table without rows older than ``as_of - keep``; returns it and the count removed.

    Both counts are observed during the single write pass.
    """
    before, after = Observation(f"{name}_before"), Observation(f"{name}_after")
    counted = df.observe(before, F.count(F.lit(1)).alias("n"))
    kept = expire_rows(counted, ts_col, as_of, keep).observe(after, F.count(F.lit(1)).alias("n"))
    written = store.replace(name, kept)
    return written, int(before.get["n"]) - int(after.get["n"])


def summarise_daily_weather(raw: DataFrame, as_of: datetime, store: TableStore,
                            keep: timedelta = timedelta(days=30)) -> DataFrame:
    """Rewrite the stored daily weather summary from the raw rows that are still there.

    Raw rows older than ``keep`` may have been removed, so a stored row of a day that
    began before then stays as it is.
    """
    fresh = daily_weather(raw)
    if store.has("daily_weather"):
        complete = utc_date(ts_lit(as_of - keep + timedelta(days=1) - timedelta(microseconds=1)))
        kept = store.read("daily_weather").where(F.col("day") < complete)
        fresh = fresh.join(kept, ["cell", "day"], "left_anti").unionByName(kept)
    return store.replace("daily_weather", fresh)


# --- landing and loading ----------------------------------------------------------------------

RESPONSE = "bbox_id string, fetched long, body struct<time: bigint, states: array<array<string>>>"


def land_state_snapshots(responses: DataFrame, tiles: DataFrame, store: TableStore,
                         max_tiles: int = 6) -> tuple[DataFrame, DataFrame]:
    """Store landed aircraft responses of the first ``max_tiles`` boxes as raw snapshots.

    ``responses`` holds ``bbox_id``, ``fetched_at`` and the response ``body`` text.
    Failed responses (body not valid JSON) and other boxes store nothing. The valid
    ones are written as JSON lines and read from there, since only the file reader
    keeps numbers as they were written (``35.10`` stays ``35.10``). Returns the
    stored rows and the aircraft count of each stored snapshot.
    """
    polled = responses.join(F.broadcast(first_tiles(tiles, max_tiles).select("bbox_id")),
                            "bbox_id", "left_semi")
    envelope = F.to_json(F.struct("bbox_id", F.unix_micros("fetched_at").alias("fetched")))
    # In valid JSON line breaks stand only between values.
    line = F.concat(F.rtrim(envelope, F.lit("}")), F.lit(',"body":'), F.translate("body", "\r\n", "  "), F.lit("}"))
    landed = f"{run_folder(store.spark, 'responses')}/lines"
    polled.filter(is_valid_json("body")).select(line).write.text(landed)
    rows = store.spark.read.schema(RESPONSE).json(landed).select(
        "bbox_id", F.timestamp_micros("fetched").alias("fetched_at"), "body.time", "body.states")
    stored = store.replace("snapshots_batch", rows)
    store.append("snapshots_raw", stored)
    return stored, aircraft_per_snapshot(stored)


def ingest_city_list(spark, paths: list[str], store: TableStore) -> tuple[DataFrame, int]:
    """Read city-list files (top-level JSON arrays, plain or gzip) into the raw city collection.

    Non-object elements are skipped and ``_id`` is set from ``id`` where absent. The
    collection is replaced as a new version, so a file that is not an array fails
    the job and leaves the previous contents current. Returns the collection and
    the number of documents loaded.
    """
    docs = with_document_id(read_json_array(spark, paths, schemas.CITY_DOCS))
    version: dict[str, DataFrame] = {}

    def write(df: DataFrame) -> None:
        version["docs"] = store.replace("city_docs", df)

    n = counted_write(docs, write)
    return version["docs"], n


def weather_snapshot_report(spark, root: str, bins: int = 40) -> tuple[DataFrame, DataFrame]:
    """Cells per label and the temperature histogram of the newest curated export."""
    latest = read_latest_export(spark, root, "weather_latest", schemas.CELL_WEATHER)
    return condition_counts(latest), temperature_histogram(latest, bins)
