"""The whole data flow as one Spark application, restartable step by step."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import schemas
from skyweave.operators.merge import new_keys_only
from skyweave.plans import jobs as E
from skyweave.sinks.store import TableStore

STEP_SUMMARY = "step string, table_name string, rows bigint"

# Curated tables of the flow and their schemas.
FLOW_TABLES = {
    "cities": schemas.CITY_ROWS,
    "weather_latest": schemas.CELL_WEATHER,
    "weather_raw": schemas.WEATHER_OBS,
    "snapshots_raw": schemas.STATE_SNAPSHOTS,
    "weather_history": schemas.CELL_HISTORY,
    "states": schemas.FLIGHT_STATES,
}


@dataclass
class FlowInputs:
    city_docs: DataFrame
    cities: DataFrame
    latest: DataFrame
    raw_weather: DataFrame
    weather_feed: DataFrame
    snapshots: DataFrame
    keyed_snapshots: DataFrame
    hits: DataFrame


def ensure_columns(store: TableStore, name: str, schema) -> bool:
    """Add the schema's columns missing from a stored table (as NULL), as a new version.

    Returns whether the table changed; a table that already has them is left alone.
    """
    current = store.read(name)
    missing = [f for f in schema.fields if f.name not in current.columns]
    if not missing:
        return False
    for f in missing:
        current = current.withColumn(f.name, F.lit(None).cast(f.dataType))
    store.replace(name, current.select(*schemas.column_names(schema)))
    return True


def ensure_tables(store: TableStore, inputs: FlowInputs | None = None) -> None:
    """Create each curated table once, and add columns that older versions of a table
    lack (the city table's ``cell``). New tables start from ``inputs``, or empty."""
    starts = {} if inputs is None else {
        "cities": inputs.cities, "weather_latest": inputs.latest, "weather_raw": inputs.raw_weather}
    spark = store.spark
    for name, schema in FLOW_TABLES.items():
        if not store.has(name):
            df = starts.get(name)
            if df is not None:
                for f in schema.fields:
                    if f.name not in df.columns:
                        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
            store.replace(name, df.select(*schemas.column_names(schema)) if df is not None
                          else spark.createDataFrame([], schema))
        else:
            ensure_columns(store, name, schema)
    hits = E.hits_table(store)
    if not hits.exists():
        hits.write_all(spark.createDataFrame([], E.HITS_BY_DAY))


def full_refresh(spark: SparkSession, inputs: FlowInputs, root: str, as_of: datetime,
                 export: str | None = None) -> DataFrame:
    """Tables, city cells, weather refresh and sync, retention, states and snapshot hits.

    Every step reads the store's current tables and writes new versions; a marker
    table records each finished step of a run time, so rerunning with the same ``root``
    and ``as_of`` after a stop resumes at the first unfinished step, a finished run
    changes nothing, and a later run time refreshes anew.
    """
    store = TableStore(spark, root)
    ensure_tables(store, inputs)
    summary: list[tuple[str, str, int]] = []
    run_time = f"{as_of:%Y%m%dT%H%M%S}"

    def step(name: str, run) -> None:
        marker = f"_done_{name}_{run_time}"
        if not store.has(marker):
            run()
            store.replace(marker, spark.range(1).select(F.lit(name).alias("step")))

    def city_cells() -> None:
        E.build_city_cells(inputs.city_docs, store.read("cities"), store.read("weather_latest"), store)

    def refresh() -> None:
        batch = f"refresh_batch_{run_time}"
        if not store.has(batch):
            store.replace(batch, E.refresh_stale_weather(
                store.read("weather_latest"), store.read("weather_raw"), inputs.weather_feed, as_of))
        # After a stop between this append and the marker, the same rows come again.
        store.append("weather_raw", new_keys_only(store.read(batch), store.read("weather_raw"), ["cell", "fetched_at"]))

    def sync() -> None:
        merged = E.sync_latest_weather(store.read("weather_raw"), store.read("weather_latest"), as_of)
        store.replace("weather_latest", merged)

    def retention() -> None:
        E.expire_table(store, "weather_raw", store.read("weather_raw"), "fetched_at", as_of,
                       timedelta(days=30))

    def land() -> None:
        store.replace("snapshots_raw", inputs.snapshots.select(
            *schemas.column_names(schemas.STATE_SNAPSHOTS)))

    def states() -> None:
        E.load_recent_states(store.read("snapshots_raw"), as_of, store, export=export)

    def hits() -> None:
        E.build_snapshot_hits(inputs.keyed_snapshots, store.read("weather_latest"), as_of, store, existing=inputs.hits)

    for name, run in [("city_cells", city_cells), ("refresh_weather", refresh),
                      ("sync_weather", sync), ("expire_weather", retention),
                      ("land_snapshots", land), ("load_states", states),
                      ("snapshot_hits", hits)]:
        step(name, run)
    for name in FLOW_TABLES:
        summary.append(("full_refresh", name, store.read(name).count()))
    summary.append(("full_refresh", "hits", E.read_hits(store, inputs.hits).count()))
    return spark.createDataFrame(summary, STEP_SUMMARY)
