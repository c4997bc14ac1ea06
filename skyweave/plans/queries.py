"""The catalogue of runnable queries: each reads a folder of stored tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per stored table, and returns a DataFrame. Jobs that write
do so under a fresh folder below the session's shared root and return what
they wrote, read back. ``as_of`` is the run time; by default the tables' own.

Where a query's result is fully determined, the ``*_SQL`` constant beside it
states that result in DuckDB SQL over the same tables (views named after them).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave import schemas
from skyweave.functions import columns as C
from skyweave.operators import conditions as N
from skyweave.operators import flatten as P
from skyweave.operators import geo as G
from skyweave.operators import joins as J
from skyweave.operators import latest as L
from skyweave.operators import maintenance as K
from skyweave.operators import merge as M
from skyweave.operators import reports as R
from skyweave.operators import traffic as W
from skyweave.plans import areas as Z
from skyweave.plans import jobs as E
from skyweave.plans.refresh import FlowInputs
from skyweave.plans.refresh import full_refresh as run_flow
from skyweave.plans.reference_sql import (
    AS_OF_SQL,
    cell_sql,
    label_counts_sql,
    label_report_sql,
    number_sql,
    pct_sql,
    temp_sql,
    valid_sql,
)
from skyweave.session import run_folder
from skyweave.sinks import exports as X
from skyweave.sinks.store import TableStore
from skyweave.streaming import jobs as S
from skyweave.sources.readers import read_table
from skyweave.sources.readers import scan_table as scan

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, run_folder(spark, label))


# --- scalar column queries --------------------------------------------------------------------

WEATHER_LABEL_SQL = f"""
SELECT cell, fetched_at, {label_report_sql('payload')} AS label_report,
       {label_counts_sql('payload')} AS label_counts, {label_counts_sql('payload')} AS label_hits
FROM weather_obs
"""


def weather_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three label variants of every raw weather payload."""
    return _t(spark, tables_dir, "weather_obs").select(
        "cell", "fetched_at", C.label_report("payload").alias("label_report"),
        C.label_counts("payload").alias("label_counts"), C.label_hits("payload").alias("label_hits"))


WEATHER_ATTRIBUTES_SQL = f"""
SELECT icao24, ts, cell, {label_counts_sql('weather')} AS weather_kind,
       {temp_sql('weather')} AS weather_temp_k
FROM flight_hits
"""


def weather_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed weather kind and Kelvin temperature recomputed from each stored hit's payload."""
    hits = _t(spark, tables_dir, "flight_hits")
    return E.weather_attributes(hits).select("icao24", "ts", "cell", "weather_kind",
                                             "weather_temp_k")


CLEAN_CALLSIGN_SQL = r"""
SELECT icao24, ts, callsign,
       nullif(regexp_replace(callsign, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS clean
FROM flight_states
"""


def clean_callsign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns with surrounding whitespace removed, blank ones as NULL."""
    return _t(spark, tables_dir, "flight_states").select(
        "icao24", "ts", "callsign", C.clean_callsign("callsign").alias("clean"))


EPOCH_TO_TIMESTAMP_SQL = """
SELECT bbox_id, fetched_at, time, to_timestamp(time) AS ts FROM state_snapshots
"""


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot epoch seconds as UTC timestamps."""
    return _t(spark, tables_dir, "state_snapshots").select(
        "bbox_id", "fetched_at", "time", C.epoch_to_timestamp("time").alias("ts"))


PAYLOAD_TO_JSON_SQL = """
SELECT cell, fetched_at, coalesce(json_valid(payload), false) AS valid,
       CASE WHEN json_valid(payload) THEN payload END AS weather
FROM weather_obs
"""


def payload_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw payload is valid JSON, and the payload when it is."""
    return _t(spark, tables_dir, "weather_obs").select(
        "cell", "fetched_at", C.is_valid_json("payload").alias("valid"),
        C.payload_to_json("payload").alias("weather"))


WITH_TIME_PARTITIONS_SQL = """
SELECT icao24, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       strftime(ts AT TIME ZONE 'UTC', '%H') AS hour,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_num
FROM flight_states
"""


def with_time_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date and hour partition values of each state, as text and typed."""
    states = _t(spark, tables_dir, "flight_states").select("icao24", "ts")
    text = P.with_time_partitions(states, "ts")
    return P.with_time_partitions(text, "ts", typed=True, names=("date", "hour_num"))


VALID_COORDINATES_SQL = f"""
SELECT id, coord.lat AS lat, coord.lon AS lon, {valid_sql('coord.lat', 'coord.lon')} AS valid
FROM city_docs
"""


def valid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which city document coordinates are usable."""
    docs = _t(spark, tables_dir, "city_docs")
    return docs.select("id", F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"),
                       C.valid_coordinates("coord.lat", "coord.lon").alias("valid"))


# --- projections and filters ------------------------------------------------------------------

WITH_DOCUMENT_ID_SQL = """
SELECT id, coalesce(_id, id) AS _id, name, state, country, coord FROM city_docs
"""


def with_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City documents with a document id, taken from the city id when absent."""
    return P.with_document_id(_t(spark, tables_dir, "city_docs"))


CURATE_CITIES_SQL = """
SELECT id AS city_id, name, state, country, coord.lat AS lat, coord.lon AS lon
FROM city_docs
WHERE country = 'US' AND coord IS NOT NULL AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL
"""


def curate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US city documents with coordinates, flattened into city rows."""
    return P.curate_cities(_t(spark, tables_dir, "city_docs"))


WITHIN_LOOKBACK_SQL = f"""
SELECT * FROM flight_states WHERE ts >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""


def within_lookback(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Aircraft states of the last hour, with no upper bound."""
    return P.within_lookback(_t(spark, tables_dir, "flight_states"), "ts", as_of,
                             timedelta(minutes=60))


EXPLODE_STATE_VECTORS_SQL = """
SELECT bbox_id, to_timestamp(time) AS ts, s[1] AS icao24, s[2] AS callsign,
       TRY_CAST(s[7] AS DOUBLE) AS lat, TRY_CAST(s[6] AS DOUBLE) AS lon,
       TRY_CAST(s[9] AS BOOLEAN) AS on_ground, TRY_CAST(s[10] AS DOUBLE) AS velocity,
       TRY_CAST(s[11] AS DOUBLE) AS heading, TRY_CAST(s[12] AS DOUBLE) AS vert_rate,
       TRY_CAST(s[14] AS DOUBLE) AS geo_altitude, TRY_CAST(s[8] AS DOUBLE) AS baro_altitude
FROM (SELECT bbox_id, time, unnest(states) AS s FROM state_snapshots WHERE states IS NOT NULL)
"""


def explode_state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positional state array of every stored snapshot as a typed row."""
    return P.explode_state_vectors(_t(spark, tables_dir, "state_snapshots"))


EXPLODE_STATE_RECORDS_SQL = r"""
SELECT region_code, t, e.icao24 AS icao24,
       nullif(regexp_replace(e.callsign, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS callsign,
       e.latitude AS lat, e.longitude AS lon, e.velocity AS velocity,
       e.vertical_rate AS vert_rate, e.on_ground AS on_ground
FROM (SELECT region_code, t, unnest(states) AS e FROM keyed_snapshots WHERE states IS NOT NULL)
WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL
"""


def explode_state_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed state object with a position, callsign cleaned."""
    return P.explode_state_records(_t(spark, tables_dir, "keyed_snapshots"))


FILTER_STATES_SQL = """
SELECT * FROM flight_states
WHERE lat BETWEEN 32 AND 42 AND lon BETWEEN -114 AND -103
  AND ts = TIMESTAMPTZ '2026-02-09 23:30:00+00'
"""


def filter_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States in one box at one snapshot time, as a position-service request selects them."""
    return P.filter_states(_t(spark, tables_dir, "flight_states"), bbox=(32.0, -114.0, 42.0, -103.0),
                           icao24=[], time=datetime(2026, 2, 9, 23, 30, tzinfo=timezone.utc))


FRESH_WEATHER_SQL = f"""
SELECT * FROM cell_weather
WHERE last_updated IS NOT NULL AND last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""


def fresh_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Cells whose latest weather is at most an hour old."""
    return P.fresh_weather(_t(spark, tables_dir, "cell_weather"), as_of)


PAYLOAD_UPDATES_SQL = f"""
SELECT cell, coalesce(fetched_at, {AS_OF_SQL}) AS fetched_at, payload
FROM weather_obs WHERE cell IS NOT NULL AND payload IS NOT NULL
"""


def payload_updates(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw weather shaped into merge input."""
    return P.payload_updates(_t(spark, tables_dir, "weather_obs"), as_of)


SCAN_TABLE_SQL = f"""
SELECT icao24, ts, cell FROM flight_states
WHERE ts >= {AS_OF_SQL} - INTERVAL 20 MINUTE AND cell IS NOT NULL
"""


def scan_table(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """A projected, filtered scan of the states table; both reach the Parquet reader."""
    where = (F.col("ts") >= C.ts_lit(as_of - timedelta(minutes=20))) & F.col("cell").isNotNull()
    return scan(spark, f"{tables_dir}/flight_states.parquet", ["icao24", "ts", "cell"], where,
                schemas.FLIGHT_STATES)


# --- spatial ----------------------------------------------------------------------------------

ASSIGN_CELLS_SQL = f"""
SELECT id, coord.lat AS lat, coord.lon AS lon, {cell_sql('coord.lat', 'coord.lon')} AS cell
FROM city_docs
"""


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid cell of each city document's point."""
    docs = _t(spark, tables_dir, "city_docs").select(
        "id", F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"))
    return G.assign_cells(docs)


CELL_CENTERS_SQL = """
SELECT cell,
       degrees(asin(greatest(-1, least(1, 1.5 * 3.729 * r * cos(radians(37.5)) / 6371.0088)))) AS lat,
       degrees(3.729 * sqrt(3) * (q + r / 2) / (6371.0088 * cos(radians(37.5)))) AS lon
FROM (SELECT DISTINCT cell, CAST(split_part(cell, '_', 2) AS BIGINT) AS q,
             CAST(split_part(cell, '_', 3) AS BIGINT) AS r FROM cell_weather)
"""


def cell_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre point of each distinct cell of the latest-weather table."""
    cells = _t(spark, tables_dir, "cell_weather").select("cell").distinct()
    return G.cell_centers(cells)


ASSIGN_TILES_SQL = """
SELECT s.icao24, s.ts, s.lat, s.lon, b.bbox_id
FROM flight_states s JOIN tile_boxes b
  ON b.ord BETWEEN 0 AND 5 AND s.lat BETWEEN b.lamin AND b.lamax AND s.lon BETWEEN b.lomin AND b.lomax
WHERE isfinite(s.lat) AND isfinite(s.lon)
"""


def assign_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft positions tagged with each of the first six polling boxes holding them."""
    return G.assign_tiles(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "tile_boxes"))


# --- joins ------------------------------------------------------------------------------------

RESTRICT_TO_KEYS_SQL = f"""
SELECT * FROM cell_history
WHERE cell IN (SELECT cell FROM flight_states
               WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR AND cell IS NOT NULL)
"""


def restrict_to_keys(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Weather history of the cells where aircraft were in the last hour."""
    keys = P.within_lookback(_t(spark, tables_dir, "flight_states"), "ts", as_of,
                             timedelta(hours=1)).filter(F.col("cell").isNotNull())
    return J.restrict_to_keys(_t(spark, tables_dir, "cell_history"), keys, "cell")


STALE_ACTIVE_CELLS_SQL = f"""
SELECT a.cell, w.last_updated
FROM (SELECT DISTINCT cell FROM flight_states
      WHERE ts >= {AS_OF_SQL} - INTERVAL 20 MINUTE AND cell IS NOT NULL) a
LEFT JOIN cell_weather w ON a.cell = w.cell
WHERE w.last_updated IS NULL OR w.last_updated < {AS_OF_SQL} - INTERVAL 45 MINUTE
"""


def stale_active_cells(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Recently active cells whose weather is missing or older than 45 minutes."""
    active = P.within_lookback(_t(spark, tables_dir, "flight_states"), "ts", as_of,
                               timedelta(minutes=20)).filter(F.col("cell").isNotNull())
    return J.stale_active_cells(active, _t(spark, tables_dir, "cell_weather"), as_of)


SNAPSHOT_JOIN_SQL = f"""
SELECT s.icao24, s.callsign, s.ts, s.cell, w.last_updated AS weather_ts, w.weather
FROM flight_states s JOIN cell_weather w ON s.cell = w.cell
WHERE w.last_updated IS NOT NULL AND w.last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""


def snapshot_join(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """States joined to their cell's weather when fresh relative to the run time."""
    return J.snapshot_join(_t(spark, tables_dir, "flight_states"),
                           _t(spark, tables_dir, "cell_weather"), as_of)


NEAREST_ASOF_JOIN_SQL = """
SELECT icao24, ts, cell, weather_ts, weather FROM (
  SELECT s.icao24, s.ts, s.cell, h.fetched_at AS weather_ts, h.weather, s.rid,
         row_number() OVER (PARTITION BY s.rid
                            ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
                                     h.weather DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM flight_states WHERE cell IS NOT NULL) s
  JOIN cell_history h
    ON h.cell = s.cell AND h.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE
) WHERE rn = 1
"""


def nearest_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state with the same-cell observation nearest in time within 15 minutes."""
    states = _t(spark, tables_dir, "flight_states").select("icao24", "ts", "cell")
    history = _t(spark, tables_dir, "cell_history")
    return J.nearest_asof_join(states, history, right_cols=("weather",))


OBSERVE_CELLS_SQL = f"""
WITH feed AS (
  SELECT cell, payload FROM (
    SELECT cell, payload, row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM weather_obs
    WHERE payload IS NOT NULL AND cell IS NOT NULL AND fetched_at <= {AS_OF_SQL}
  ) WHERE rn = 1),
plan AS (SELECT cell FROM cell_weather
         WHERE last_updated IS NULL OR last_updated < {AS_OF_SQL} - INTERVAL 30 MINUTE)
SELECT p.cell, degrees(asin(greatest(-1, least(1, 1.5 * 3.729 * CAST(split_part(p.cell, '_', 3) AS BIGINT)
             * cos(radians(37.5)) / 6371.0088)))) AS lat,
       degrees(3.729 * sqrt(3) * (CAST(split_part(p.cell, '_', 2) AS BIGINT)
             + CAST(split_part(p.cell, '_', 3) AS BIGINT) / 2)
             / (6371.0088 * cos(radians(37.5)))) AS lon,
       'standard' AS units, 'openweather_current' AS source, {AS_OF_SQL} AS fetched_at, f.payload
FROM plan p JOIN feed f ON p.cell = f.cell
"""

def observe_cells(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """One landed observation per stale cell, wrapped as a raw weather row."""
    latest = _t(spark, tables_dir, "cell_weather")
    plan = latest.filter(F.col("last_updated").isNull()
                         | (F.col("last_updated") < C.ts_lit(as_of - timedelta(minutes=30))))
    return J.observe_cells(plan, _t(spark, tables_dir, "weather_obs"), as_of)


# --- latest, aggregates and top-k -------------------------------------------------------------

LATEST_PER_KEY_SQL = """
SELECT cell, lat, lon, units, source, fetched_at, payload FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cell
      ORDER BY fetched_at DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
               units DESC NULLS LAST, source DESC NULLS LAST, payload DESC NULLS LAST) AS rn
  FROM weather_obs WHERE cell IN (SELECT cell FROM cell_weather)
) WHERE rn = 1
"""

def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest whole raw weather row per cell of the latest-weather table."""
    return L.latest_per_key(_t(spark, tables_dir, "weather_obs"), "cell", "fetched_at",
                            keys=_t(spark, tables_dir, "cell_weather"))


_NEWEST_KEYED = """
  SELECT region_code, t, states FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region_code
        ORDER BY t DESC NULLS LAST,
                 array_to_string(list_transform(states, lambda s: coalesce(s.icao24, '')), ',')
                   DESC NULLS LAST) AS rn
    FROM keyed_snapshots) WHERE rn = 1
"""

LATEST_SNAPSHOTS_SQL = _NEWEST_KEYED


def latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest keyed snapshot per region, before flattening."""
    return L.latest_snapshots(_t(spark, tables_dir, "keyed_snapshots"))


DISTINCT_CELLS_SQL = "SELECT DISTINCT cell FROM flight_states WHERE cell IS NOT NULL"


ACTIVE_CELLS_SQL = f"""
SELECT DISTINCT cell FROM flight_states
WHERE ts >= {AS_OF_SQL} - INTERVAL 20 MINUTE AND cell IS NOT NULL
ORDER BY cell LIMIT 250
"""


CELL_ASSIGNMENT_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE {valid_sql('lat', 'lon')}) AS updated,
       count(*) FILTER (WHERE NOT {valid_sql('lat', 'lon')}) AS skipped,
       count(DISTINCT {cell_sql('lat', 'lon')}) AS unique_cells
FROM city_rows
"""


SNAPSHOT_STATS_SQL = """
SELECT bbox_id, count(*) AS snapshots, sum(coalesce(len(states), 0)) AS aircraft,
       CAST(max(coalesce(len(states), 0)) AS INTEGER) AS max_aircraft
FROM state_snapshots GROUP BY bbox_id
"""


REMAINING_BUDGET_SQL = """
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS fetches,
       CAST(greatest(0, 900 - count(*)) AS INTEGER) AS remaining
FROM weather_obs WHERE fetched_at IS NOT NULL GROUP BY 1
"""


REFRESH_QUEUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY last_updated ASC NULLS FIRST, cell) AS INTEGER) AS pos,
       cell, last_updated
FROM cell_weather
WHERE last_updated IS NULL OR last_updated < {AS_OF_SQL} - INTERVAL 30 MINUTE
ORDER BY last_updated ASC NULLS FIRST, cell
LIMIT (SELECT least(500, greatest(0, 900 - count(*))) FROM weather_obs
       WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-10')
"""


TOP_CALLSIGNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, callsign) AS INTEGER) AS rank, callsign, hits
FROM (SELECT coalesce(callsign, 'UNKNOWN') AS callsign, count(*) AS hits FROM flight_hits
      WHERE ts >= {AS_OF_SQL} - INTERVAL 60 MINUTE GROUP BY 1)
ORDER BY hits DESC, callsign LIMIT 15
"""


WEATHER_MIX_SQL = f"""
SELECT label, hits, {pct_sql('hits', 'total')} AS pct, total
FROM (SELECT label, count(*) AS hits, sum(count(*)) OVER () AS total
      FROM (SELECT {label_report_sql('weather')} AS label FROM flight_hits
            WHERE ts >= {AS_OF_SQL} - INTERVAL 60 MINUTE) GROUP BY label)
"""


def weather_mix(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Share of the last hour's hits per weather label."""
    return R.weather_mix(_t(spark, tables_dir, "flight_hits"), as_of)


CONDITION_COUNTS_SQL = f"""
SELECT label, count(*) AS cells
FROM (SELECT {label_counts_sql('weather')} AS label FROM cell_weather)
WHERE label IS NOT NULL GROUP BY label
"""


def condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per weather label in the latest-weather table."""
    return R.condition_counts(_t(spark, tables_dir, "cell_weather"))


TEMPERATURE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT t FROM (SELECT {temp_sql('weather')} AS t FROM cell_weather) WHERE t IS NOT NULL),
r AS (SELECT CASE WHEN min(t) = max(t) THEN min(t) - 0.5 ELSE min(t) END AS lo,
             CASE WHEN min(t) = max(t) THEN max(t) + 0.5 ELSE max(t) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 40 AS width FROM r WHERE lo IS NOT NULL),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(40))
SELECT b.bin, w.lo + (b.bin - 1) * w.width AS lo, w.lo + b.bin * w.width AS hi,
       (SELECT count(*) FROM v WHERE v.t >= w.lo + (b.bin - 1) * w.width
                                 AND (v.t < w.lo + b.bin * w.width OR b.bin = 40)) AS n
FROM b CROSS JOIN w
"""

def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-bin histogram of current cell temperatures."""
    return R.temperature_histogram(_t(spark, tables_dir, "cell_weather"))


# --- retention and constraints ----------------------------------------------------------------

EXPIRE_WEATHER_RAW_SQL = f"""
SELECT * FROM weather_obs
WHERE fetched_at IS NULL OR fetched_at >= {AS_OF_SQL} - INTERVAL 30 DAY
"""


def expire_weather_raw(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw weather after 30-day retention, rewritten as a new table version."""
    raw = _t(spark, tables_dir, "weather_obs")
    store = _store(spark, "expire_weather_raw")
    kept, _removed = E.expire_table(store, "weather_raw", raw, "fetched_at", as_of,
                                    timedelta(days=30))
    return kept


EXPIRE_SNAPSHOTS_SQL = f"""
SELECT * FROM state_snapshots WHERE fetched_at >= {AS_OF_SQL} - INTERVAL 7 DAY
"""


def expire_snapshots(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Raw snapshots after 7-day retention, rewritten as a new table version."""
    snaps = _t(spark, tables_dir, "state_snapshots")
    store = _store(spark, "expire_snapshots")
    kept, _removed = E.expire_table(store, "snapshots_raw", snaps, "fetched_at", as_of,
                                    timedelta(days=7))
    return kept


CONSTRAINT_VIOLATIONS_SQL = """
WITH pk_city AS (SELECT city_id, count(*) AS n FROM city_rows GROUP BY city_id),
     pk_cell AS (SELECT cell, count(*) AS n FROM cell_weather GROUP BY cell)
SELECT 'city_rows' AS table_name, 'pk_unique' AS rule,
       CAST(coalesce(sum(n) FILTER (WHERE city_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS violations FROM pk_city
UNION ALL SELECT 'city_rows', 'pk_not_null', CAST(coalesce(sum(n) FILTER (WHERE city_id IS NULL), 0) AS BIGINT) FROM pk_city
UNION ALL SELECT 'cell_weather', 'pk_unique', CAST(coalesce(sum(n) FILTER (WHERE cell IS NOT NULL AND n > 1), 0) AS BIGINT) FROM pk_cell
UNION ALL SELECT 'cell_weather', 'pk_not_null', CAST(coalesce(sum(n) FILTER (WHERE cell IS NULL), 0) AS BIGINT) FROM pk_cell
UNION ALL SELECT 'cell_history', 'not_null:cell', count(*) FILTER (WHERE cell IS NULL) FROM cell_history
UNION ALL SELECT 'cell_history', 'not_null:fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM cell_history
UNION ALL SELECT 'cell_history', 'fk_cell', count(*) FROM cell_history h
          WHERE h.cell IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cell_weather w WHERE w.cell = h.cell)
UNION ALL SELECT 'flight_hits', 'not_null:icao24', count(*) FILTER (WHERE icao24 IS NULL) FROM flight_hits
UNION ALL SELECT 'flight_hits', 'not_null:ts', count(*) FILTER (WHERE ts IS NULL) FROM flight_hits
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the curated tables' key, not-null and history-to-cell rules."""
    return K.constraint_violations(_t(spark, tables_dir, "city_rows"),
                                   _t(spark, tables_dir, "cell_weather"),
                                   _t(spark, tables_dir, "cell_history"),
                                   _t(spark, tables_dir, "flight_hits"))


# --- merges -----------------------------------------------------------------------------------

UPSERT_CITIES_SQL = """
WITH u AS (
  SELECT city_id, name, state, country, lat, lon FROM (
    SELECT id AS city_id, name, state, country, coord.lat AS lat, coord.lon AS lon,
           row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST, state DESC NULLS LAST,
                              country DESC NULLS LAST, coord.lat DESC NULLS LAST,
                              coord.lon DESC NULLS LAST) AS rn
    FROM city_docs
    WHERE country = 'US' AND coord IS NOT NULL AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL
  ) WHERE rn = 1),
merged AS (
  SELECT coalesce(t.city_id, u.city_id) AS city_id,
         CASE WHEN u.city_id IS NOT NULL THEN u.name ELSE t.name END AS name,
         CASE WHEN u.city_id IS NOT NULL THEN u.state ELSE t.state END AS state,
         CASE WHEN u.city_id IS NOT NULL THEN u.country ELSE t.country END AS country,
         CASE WHEN u.city_id IS NOT NULL THEN u.lat ELSE t.lat END AS lat,
         CASE WHEN u.city_id IS NOT NULL THEN u.lon ELSE t.lon END AS lon,
         t.cell AS cell
  FROM city_rows t FULL OUTER JOIN u ON t.city_id = u.city_id)
SELECT * FROM merged
"""

def upsert_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated US city documents merged into the city table by city id."""
    updates = P.curate_cities(_t(spark, tables_dir, "city_docs"))
    return M.upsert_cities(_t(spark, tables_dir, "city_rows"), updates)


SEED_CELLS_SQL = """
SELECT cell, last_updated, weather FROM cell_weather
UNION ALL
SELECT DISTINCT cell, NULL::TIMESTAMPTZ, NULL::VARCHAR FROM city_rows
WHERE cell IS NOT NULL AND cell NOT IN (SELECT cell FROM cell_weather)
"""


def seed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City cells missing from the latest-weather table added with empty weather."""
    return M.seed_cells(_t(spark, tables_dir, "cell_weather"), _t(spark, tables_dir, "city_rows"))


UPSERT_PAYLOADS_SQL = """
WITH u AS (
  SELECT cell, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM weather_obs WHERE cell IS NOT NULL AND fetched_at IS NOT NULL AND payload IS NOT NULL
  ) WHERE rn = 1)
SELECT coalesce(t.cell, u.cell) AS cell,
       CASE WHEN u.cell IS NOT NULL THEN u.fetched_at ELSE t.last_updated END AS last_updated,
       CASE WHEN u.cell IS NOT NULL THEN u.payload ELSE t.weather END AS weather
FROM cell_weather t FULL OUTER JOIN u ON t.cell = u.cell
"""

def upsert_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest raw payload per cell merged into the latest-weather table, last write winning."""
    return M.upsert_payloads(_t(spark, tables_dir, "cell_weather"), _t(spark, tables_dir, "weather_obs"))


# --- jobs -------------------------------------------------------------------------------------

RECENT_WEATHER_EXPOSURE_SQL = f"""
WITH m AS (
  SELECT s.icao24, s.callsign, s.ts, s.lat, s.lon, s.cell, h.fetched_at AS weather_ts, h.weather,
         row_number() OVER (PARTITION BY s.rid
                            ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
                                     h.weather DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM flight_states
        WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR AND cell IS NOT NULL) s
  JOIN (SELECT * FROM cell_history WHERE fetched_at >= {AS_OF_SQL} - INTERVAL 2 HOUR) h
    ON h.cell = s.cell AND h.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE),
labelled AS (SELECT {label_report_sql('weather')} AS label FROM m WHERE rn = 1)
SELECT label, states, {pct_sql('states', 'total')} AS pct, total
FROM (SELECT label, count(*) AS states, sum(count(*)) OVER () AS total FROM labelled GROUP BY label)
"""

def recent_weather_exposure(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """What weather aircraft flew through in the last hour, as a mix of labels.

    Each state of the last hour (repeats counted) takes the nearest same-cell
    observation of the last two hours within 15 minutes; unmatched states drop out.
    """
    states = _t(spark, tables_dir, "flight_states").filter(
        (F.col("ts") >= C.ts_lit(as_of - timedelta(hours=1))) & F.col("cell").isNotNull()) \
        .select("ts", "cell")
    obs = _t(spark, tables_dir, "cell_history").filter(
        F.col("fetched_at") >= C.ts_lit(as_of - timedelta(hours=2))).select("cell", "fetched_at",
                                                                           "weather")
    matched = J.nearest_asof_join(states, W.observed_labels(obs), right_cols=("label",))
    return R.label_mix(matched, count_name="states")


BUILD_CITY_CELLS_SQL = """
WITH u AS (
  SELECT city_id, name, state, country, lat, lon FROM (
    SELECT id AS city_id, name, state, country, coord.lat AS lat, coord.lon AS lon,
           row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST, state DESC NULLS LAST,
                              country DESC NULLS LAST, coord.lat DESC NULLS LAST,
                              coord.lon DESC NULLS LAST) AS rn
    FROM city_docs
    WHERE country = 'US' AND coord IS NOT NULL AND coord.lat IS NOT NULL AND coord.lon IS NOT NULL
  ) WHERE rn = 1),
merged AS (
  SELECT coalesce(t.city_id, u.city_id) AS city_id,
         CASE WHEN u.city_id IS NOT NULL THEN u.name ELSE t.name END AS name,
         CASE WHEN u.city_id IS NOT NULL THEN u.state ELSE t.state END AS state,
         CASE WHEN u.city_id IS NOT NULL THEN u.country ELSE t.country END AS country,
         CASE WHEN u.city_id IS NOT NULL THEN u.lat ELSE t.lat END AS lat,
         CASE WHEN u.city_id IS NOT NULL THEN u.lon ELSE t.lon END AS lon,
         t.cell AS cell
  FROM city_rows t FULL OUTER JOIN u ON t.city_id = u.city_id)
SELECT city_id, name, state, country, lat, lon, coalesce(""" + cell_sql("lat", "lon") + """, cell) AS cell
FROM merged
"""

def build_city_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate city documents into the city table with cells, and seed new cells."""
    result = E.build_city_cells(_t(spark, tables_dir, "city_docs"), _t(spark, tables_dir, "city_rows"),
                                _t(spark, tables_dir, "cell_weather"), _store(spark, "city_cells"))
    return result.cities


REFRESH_STALE_WEATHER_SQL = f"""
WITH feed AS (
  SELECT cell, payload FROM (
    SELECT cell, payload, row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM weather_obs
    WHERE payload IS NOT NULL AND cell IS NOT NULL AND fetched_at <= {AS_OF_SQL}
  ) WHERE rn = 1),
plan AS (SELECT cell FROM cell_weather
         WHERE last_updated IS NULL OR last_updated < {AS_OF_SQL} - INTERVAL 30 MINUTE
         ORDER BY last_updated ASC NULLS FIRST, cell
         LIMIT (SELECT least(500, greatest(0, 900 - count(*))) FROM weather_obs
                WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-10'))
SELECT p.cell, degrees(asin(greatest(-1, least(1, 1.5 * 3.729 * CAST(split_part(p.cell, '_', 3) AS BIGINT)
             * cos(radians(37.5)) / 6371.0088)))) AS lat,
       degrees(3.729 * sqrt(3) * (CAST(split_part(p.cell, '_', 2) AS BIGINT)
             + CAST(split_part(p.cell, '_', 3) AS BIGINT) / 2)
             / (6371.0088 * cos(radians(37.5)))) AS lon,
       'standard' AS units, 'openweather_current' AS source, {AS_OF_SQL} AS fetched_at, f.payload
FROM plan p JOIN feed f ON p.cell = f.cell
"""

def refresh_stale_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stale cells within the daily budget, each with one landed observation appended as raw."""
    raw = _t(spark, tables_dir, "weather_obs")
    rows = E.refresh_stale_weather(_t(spark, tables_dir, "cell_weather"), raw, raw, as_of)
    store = _store(spark, "refresh_stale_weather")
    written = store.replace("refresh_batch", rows)
    E.raw_weather(store, raw).append(written)
    return written


SYNC_LATEST_WEATHER_SQL = f"""
WITH n AS (
  SELECT cell, fetched_at, payload FROM (
    SELECT cell, fetched_at, payload,
           row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC NULLS LAST,
                              payload DESC NULLS LAST) AS rn
    FROM weather_obs WHERE cell IN (SELECT cell FROM cell_weather)
  ) WHERE rn = 1 AND payload IS NOT NULL AND json_valid(payload))
SELECT t.cell,
       CASE WHEN n.cell IS NOT NULL THEN coalesce(n.fetched_at, {AS_OF_SQL}) ELSE t.last_updated END
         AS last_updated,
       CASE WHEN n.cell IS NOT NULL THEN n.payload ELSE t.weather END AS weather
FROM cell_weather t LEFT JOIN n ON t.cell = n.cell
"""

def sync_latest_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The latest-weather table after copying in each known cell's newest observation."""
    merged = E.sync_latest_weather(_t(spark, tables_dir, "weather_obs"),
                                   _t(spark, tables_dir, "cell_weather"), as_of)
    return _store(spark, "sync_latest_weather").replace("weather_latest", merged)


def drain_stale_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Refresh-and-sync rounds at one run time until nothing more can be refreshed."""
    raw = _t(spark, tables_dir, "weather_obs")
    latest, _rounds = E.drain_stale_weather(_t(spark, tables_dir, "cell_weather"), raw, raw, as_of,
                                            _store(spark, "drain_stale_weather"))
    return latest


LOAD_RECENT_STATES_SQL = f"""
WITH recent AS (
  SELECT to_timestamp(time) AS ts, s[1] AS icao24, s[2] AS callsign,
         TRY_CAST(s[7] AS DOUBLE) AS lat, TRY_CAST(s[6] AS DOUBLE) AS lon,
         TRY_CAST(s[9] AS BOOLEAN) AS on_ground, TRY_CAST(s[10] AS DOUBLE) AS velocity,
         TRY_CAST(s[11] AS DOUBLE) AS heading, TRY_CAST(s[12] AS DOUBLE) AS vert_rate,
         TRY_CAST(s[14] AS DOUBLE) AS geo_altitude, TRY_CAST(s[8] AS DOUBLE) AS baro_altitude
  FROM (SELECT time, unnest(states) AS s FROM state_snapshots
        WHERE states IS NOT NULL AND time >= epoch({AS_OF_SQL} - INTERVAL 20 MINUTE))),
celled AS (SELECT ts, icao24, callsign, lat, lon, {cell_sql('lat', 'lon')} AS cell, on_ground, velocity,
                  heading, vert_rate, geo_altitude, baro_altitude FROM recent)
SELECT ts, icao24, callsign, lat, lon, cell, on_ground, velocity, heading, vert_rate, geo_altitude,
       baro_altitude FROM (
  SELECT *, row_number() OVER (
      PARTITION BY icao24, ts
      ORDER BY callsign DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
               cell DESC NULLS LAST, on_ground DESC NULLS LAST, velocity DESC NULLS LAST,
               heading DESC NULLS LAST, vert_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST,
               baro_altitude DESC NULLS LAST) AS rn
  FROM celled) WHERE rn = 1
"""

def load_recent_states(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The last 20 minutes of raw snapshots as keyed states with cells, merged and exported."""
    store = _store(spark, "load_recent_states")
    return E.load_recent_states(_t(spark, tables_dir, "state_snapshots"), as_of, store,
                                export=f"{store.root}/states_hourly")


REFRESH_ACTIVE_CELLS_SQL = f"""
WITH feed AS (
  SELECT cell, payload FROM (
    SELECT cell, payload, row_number() OVER (PARTITION BY cell ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM weather_obs
    WHERE payload IS NOT NULL AND cell IS NOT NULL AND fetched_at <= {AS_OF_SQL}
  ) WHERE rn = 1),
active AS (SELECT DISTINCT cell FROM flight_states
           WHERE ts >= {AS_OF_SQL} - INTERVAL 20 MINUTE AND cell IS NOT NULL ORDER BY cell LIMIT 250),
stale AS (SELECT a.cell FROM active a LEFT JOIN cell_weather w ON a.cell = w.cell
          WHERE w.last_updated IS NULL OR w.last_updated < {AS_OF_SQL} - INTERVAL 45 MINUTE)
SELECT s.cell, {AS_OF_SQL} AS fetched_at, f.payload AS weather FROM stale s JOIN feed f ON s.cell = f.cell
"""

def refresh_active_cells(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """History rows written by refreshing the stale cells where aircraft are."""
    # A fresh store: the history and raw tables it appends to hold this run's rows.
    store = _store(spark, "refresh_active_cells")
    return E.refresh_active_cells(_t(spark, tables_dir, "flight_states"),
                                  _t(spark, tables_dir, "cell_weather"),
                                  _t(spark, tables_dir, "weather_obs"), as_of, store,
                                  raw_export=f"{store.root}/weather_raw_hourly")


BUILD_SNAPSHOT_HITS_SQL = f"""
WITH newest AS ({_NEWEST_KEYED}),
flat AS (
  SELECT e.icao24 AS icao24,
         nullif(regexp_replace(e.callsign, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '')
           AS callsign,
         t AS ts, e.latitude AS lat, e.longitude AS lon
  FROM (SELECT t, unnest(states) AS e FROM newest WHERE states IS NOT NULL)
  WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL),
placed AS (SELECT *, {cell_sql('lat', 'lon')} AS cell FROM flat),
per_key AS (
  SELECT icao24, ts, cell, max(callsign) AS callsign,
         arg_max(lat, (lat, lon)) AS lat, arg_max(lon, (lat, lon)) AS lon
  FROM placed WHERE cell IS NOT NULL GROUP BY icao24, ts, cell)
SELECT k.icao24, k.callsign, k.ts, k.lat, k.lon, k.cell, w.last_updated AS weather_ts, w.weather
FROM per_key k JOIN cell_weather w ON k.cell = w.cell
WHERE w.last_updated IS NOT NULL AND w.last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""


def build_snapshot_hits(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hits of the newest keyed snapshot per region, upserted into the hits table."""
    store = _store(spark, "snapshot_hits")
    return E.build_snapshot_hits(_t(spark, tables_dir, "keyed_snapshots"),
                                 _t(spark, tables_dir, "cell_weather"), as_of, store,
                                 existing=_t(spark, tables_dir, "flight_hits"))


BUILD_SNAPSHOT_HITS_FROM_VECTORS_SQL = rf"""
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bbox_id
                                              ORDER BY time DESC NULLS LAST,
                                                       fetched_at DESC NULLS LAST) AS rn
                 FROM state_snapshots) WHERE rn = 1),
flat AS (
  SELECT s[1] AS icao24,
         nullif(regexp_replace(s[2], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS callsign,
         to_timestamp(time) AS ts, TRY_CAST(s[7] AS DOUBLE) AS lat, TRY_CAST(s[6] AS DOUBLE) AS lon
  FROM (SELECT time, unnest(states) AS s FROM newest WHERE states IS NOT NULL)),
placed AS (SELECT *, {cell_sql('lat', 'lon')} AS cell FROM flat),
per_key AS (
  SELECT icao24, ts, cell, max(callsign) AS callsign,
         arg_max(lat, (lat, lon)) AS lat, arg_max(lon, (lat, lon)) AS lon
  FROM placed WHERE cell IS NOT NULL GROUP BY icao24, ts, cell)
SELECT k.icao24, k.callsign, k.ts, k.lat, k.lon, k.cell, w.last_updated AS weather_ts, w.weather
FROM per_key k JOIN cell_weather w ON k.cell = w.cell
WHERE w.last_updated IS NOT NULL AND w.last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""

def build_snapshot_hits_from_vectors(spark: SparkSession, tables_dir: str,
                                     as_of: datetime = AS_OF) -> DataFrame:
    """Hits of the newest positional snapshot per box, upserted into the hits table."""
    snaps = L.latest_per_key(_t(spark, tables_dir, "state_snapshots"), "bbox_id", "time")
    flat = P.explode_state_vectors(snaps).select(
        "icao24", C.clean_callsign("callsign").alias("callsign"), "ts", "lat", "lon")
    rows = E.hits_from_positions(flat, _t(spark, tables_dir, "cell_weather"), as_of)
    store = _store(spark, "vector_hits")
    written = store.replace("snapshot_hits", rows)
    E.merge_hits(store, written, _t(spark, tables_dir, "flight_hits"))
    return written


BUILD_HOURLY_HITS_SQL = f"""
WITH m AS (
  SELECT s.icao24, s.callsign, s.ts, s.lat, s.lon, s.cell, h.fetched_at AS weather_ts, h.weather,
         row_number() OVER (PARTITION BY s.rid
                            ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
                                     h.weather DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM flight_states
        WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR AND cell IS NOT NULL) s
  JOIN (SELECT * FROM cell_history WHERE fetched_at >= {AS_OF_SQL} - INTERVAL 2 HOUR) h
    ON h.cell = s.cell AND h.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE)
SELECT icao24, callsign, ts, lat, lon, cell, weather_ts, weather,
       {label_counts_sql('weather')} AS weather_kind, {temp_sql('weather')} AS weather_temp_k
FROM (SELECT *, row_number() OVER (PARTITION BY icao24, ts, cell
                                   ORDER BY callsign DESC NULLS LAST, lat DESC NULLS LAST,
                                            lon DESC NULLS LAST) AS k
      FROM m WHERE rn = 1) WHERE k = 1
"""

def build_hourly_hits(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly nearest-weather hits, merged into the hits table and exported by hour."""
    store = _store(spark, "hourly_hits")
    return E.build_hourly_hits(_t(spark, tables_dir, "flight_states"),
                               _t(spark, tables_dir, "cell_history"), as_of, store,
                               export=f"{store.root}/hits_hourly",
                               existing=_t(spark, tables_dir, "flight_hits"))


EXPORT_CURATED_SQL = f"""
SELECT 'weather_latest' AS table_name, '20260210_000000' AS run_id, count(*) AS rows FROM cell_weather
UNION ALL SELECT 'weather_history', '20260210_000000', count(*) FROM cell_history
          WHERE fetched_at > {AS_OF_SQL} - INTERVAL 1 DAY
UNION ALL SELECT 'hits', '20260210_000000', count(*) FROM flight_hits
"""

def export_curated(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Latest weather, last day of history and all hits exported under one run folder."""
    root = run_folder(spark, "export_curated")
    return X.export_curated(_t(spark, tables_dir, "cell_weather"), root, as_of,
                            history=_t(spark, tables_dir, "cell_history"),
                            hits=_t(spark, tables_dir, "flight_hits"))


EXPORT_RECENT_HITS_SQL = f"""
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM flight_hits WHERE ts >= {AS_OF_SQL} - INTERVAL 60 MINUTE
"""


def export_recent_hits(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The last hour of hits exported by UTC date and hour, read back."""
    root = run_folder(spark, "recent_hits")
    return X.export_recent_hits(_t(spark, tables_dir, "flight_hits"), root, as_of)


def full_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The whole flow as one application; returns the rows each step wrote."""
    inputs = FlowInputs(
        city_docs=_t(spark, tables_dir, "city_docs"), cities=_t(spark, tables_dir, "city_rows"),
        latest=_t(spark, tables_dir, "cell_weather"), raw_weather=_t(spark, tables_dir, "weather_obs"),
        weather_feed=_t(spark, tables_dir, "weather_obs"),
        snapshots=_t(spark, tables_dir, "state_snapshots"),
        keyed_snapshots=_t(spark, tables_dir, "keyed_snapshots"),
        hits=_t(spark, tables_dir, "flight_hits"))
    return run_flow(spark, inputs, run_folder(spark, "full_refresh"), as_of)


# --- streams ----------------------------------------------------------------------------------

STREAM_STATES_INGEST_SQL = LOAD_RECENT_STATES_SQL.replace(
    "time >= epoch(" + AS_OF_SQL + " - INTERVAL 20 MINUTE)", "time IS NOT NULL")


def stream_states_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed states table built by streaming the stored snapshots."""
    stream = S.table_stream(spark, f"{tables_dir}/state_snapshots.parquet", schemas.STATE_SNAPSHOTS)
    return S.stream_states_ingest(spark, stream, run_folder(spark, "stream_states"))


STREAM_LATEST_WEATHER_SQL = SYNC_LATEST_WEATHER_SQL


def stream_latest_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The latest-weather table kept current by streaming the raw observations."""
    stream = S.table_stream(spark, f"{tables_dir}/weather_obs.parquet", schemas.WEATHER_OBS)
    return S.stream_latest_weather(spark, stream, _t(spark, tables_dir, "cell_weather"),
                                   run_folder(spark, "stream_latest"), as_of)


STREAM_HOURLY_HITS_SQL = f"""
SELECT DISTINCT icao24, ts, cell, weather_ts, weather, {label_counts_sql('weather')} AS weather_kind
FROM ({NEAREST_ASOF_JOIN_SQL})
"""


def stream_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-weather hits maintained by streaming states and history together."""
    states = S.table_stream(spark, f"{tables_dir}/flight_states.parquet", schemas.FLIGHT_STATES)
    history = S.table_stream(spark, f"{tables_dir}/cell_history.parquet", schemas.CELL_HISTORY)
    return S.stream_hourly_hits(spark, states, history, run_folder(spark, "stream_hits"))


# --- added reports ----------------------------------------------------------------------------

_NEAREST_MATCH_ROWS = """
  SELECT s.icao24, s.ts, s.cell, h.fetched_at AS weather_ts, h.weather,
         row_number() OVER (PARTITION BY s.rid
                            ORDER BY abs(epoch_us(h.fetched_at) - epoch_us(s.ts)), h.fetched_at,
                                     h.weather DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM flight_states WHERE cell IS NOT NULL) s
  JOIN cell_history h
    ON h.cell = s.cell AND h.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE
"""

HOURLY_WEATHER_EXPOSURE_SQL = f"""
WITH m AS ({_NEAREST_MATCH_ROWS}),
labelled AS (SELECT make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour,
                    {label_report_sql('weather')} AS label FROM m WHERE rn = 1)
SELECT hour, label, states, {pct_sql('states', 'total')} AS pct, total
FROM (SELECT hour, label, count(*) AS states, sum(count(*)) OVER (PARTITION BY hour) AS total
      FROM labelled GROUP BY hour, label)
"""


def hourly_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather aircraft flew through, per UTC hour: the time series behind the last-hour mix.

    Every state with a cell takes the nearest same-cell observation within 15
    minutes (unmatched states drop out); per hour of the state time, the matched
    states per report label with their share of that hour.
    """
    states = _t(spark, tables_dir, "flight_states").select("ts", "cell")
    matched = J.nearest_asof_join(states, W.observed_labels(_t(spark, tables_dir, "cell_history")), right_cols=("label",))
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / C.MICROS_PER_HOUR) * C.MICROS_PER_HOUR)
    labelled = matched.select(hour.alias("hour"), "label")
    return R.label_mix(labelled, count_name="states", by=("hour",))


CELL_TRAFFIC_WEATHER_SQL = f"""
WITH m AS ({_NEAREST_MATCH_ROWS}),
matched AS (SELECT cell, {label_report_sql('weather')} AS label FROM m WHERE rn = 1),
per_label AS (SELECT cell, label, count(*) AS n FROM matched GROUP BY cell, label),
top AS (SELECT cell, label FROM (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY n DESC, label) AS k
                                 FROM per_label) WHERE k = 1),
traffic AS (SELECT cell, count(*) AS states FROM flight_states WHERE cell IS NOT NULL GROUP BY cell),
hit AS (SELECT cell, sum(n) AS matched FROM per_label GROUP BY cell)
SELECT t.cell, t.states, CAST(coalesce(h.matched, 0) AS BIGINT) AS matched,
       {pct_sql('coalesce(h.matched, 0)', 't.states')} AS matched_pct, top.label AS top_label
FROM traffic t LEFT JOIN hit h ON t.cell = h.cell LEFT JOIN top ON t.cell = top.cell
"""


def cell_traffic_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell: states seen, how many matched weather within 15 minutes, and the top label.

    The matched count and top label come from the as-of join; the traffic count
    is a map-side combined aggregate, so the hub cell costs one row per partition.
    Ties for the top label go to the smaller label.
    """
    states = _t(spark, tables_dir, "flight_states").filter(F.col("cell").isNotNull())
    traffic = states.groupBy("cell").agg(F.count(F.lit(1)).alias("states"))
    matched = J.nearest_asof_join(states.select("ts", "cell"), W.observed_labels(_t(spark, tables_dir, "cell_history")),
                                  right_cols=("label",))
    per_label = matched.groupBy("cell", "label").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.col("n").desc(), F.col("label")))
    summary = per_label.withColumn("_k", rank).groupBy("cell").agg(
        F.sum("n").cast("bigint").alias("matched"),
        F.max(F.when(F.col("_k") == 1, F.col("label"))).alias("top_label"))
    out = traffic.join(summary, "cell", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint"))
    return out.select("cell", "states", "matched",
                      R.pct_half_even(F.col("matched"), F.col("states")).alias("matched_pct"),
                      "top_label")


def _labelled_matches(states: str) -> str:
    """CTE `matched`: rows of a SELECT with the label of their cell's nearest weather."""
    return f"""
w AS (SELECT cell, fetched_at, min({label_report_sql('weather')}) AS label FROM cell_history GROUP BY cell, fetched_at),
matched AS (
  SELECT * FROM (
    SELECT s.*, w.label, row_number() OVER (PARTITION BY s.rid ORDER BY abs(epoch_us(w.fetched_at) - epoch_us(s.ts)),
                                                                        w.fetched_at) AS rn
    FROM (SELECT *, row_number() OVER () AS rid FROM ({states})) s
    JOIN w ON w.cell = s.cell AND w.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE)
  WHERE rn = 1)"""


_CLEAN_CALLSIGN = r"nullif(regexp_replace(callsign, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '')"

CALLSIGN_WEATHER_EXPOSURE_SQL = f"""
WITH {_labelled_matches('SELECT callsign, ts, cell FROM flight_states')}
SELECT callsign, label, states, rank() OVER (PARTITION BY label ORDER BY states DESC) AS rank
FROM (SELECT coalesce({_CLEAN_CALLSIGN}, 'UNKNOWN') AS callsign, label, count(*) AS states FROM matched GROUP BY ALL)
"""


def callsign_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns ranked by how often they flew through each kind of weather."""
    return W.callsign_weather_exposure(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_history"))


WEATHER_SPEED_EFFECT_SQL = f"""
WITH {_labelled_matches('SELECT DISTINCT * FROM flight_states WHERE NOT on_ground AND isfinite(velocity)')},
clear AS (SELECT cell, avg(velocity) AS speed FROM matched WHERE label = 'Clear' GROUP BY cell)
SELECT label, count(*) AS states, count(speed) AS compared,
       avg(CASE WHEN speed IS NOT NULL THEN velocity END) AS velocity, avg(speed) AS clear_velocity
FROM matched LEFT JOIN clear ON matched.cell = clear.cell GROUP BY label
"""


def weather_speed_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne speed under each kind of weather, beside clear weather in the same cells."""
    return W.weather_speed_effect(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_history"))


BUILD_FLIGHT_LEGS_SQL = f"""
WITH {_labelled_matches('SELECT DISTINCT icao24, ts, cell FROM flight_states')},
polls AS (SELECT icao24, ts, ts - lag(ts) OVER (PARTITION BY icao24 ORDER BY ts) AS pause
          FROM (SELECT DISTINCT icao24, ts FROM flight_states)),
legs AS (SELECT icao24, ts, count(*) FILTER (pause IS NULL OR pause > INTERVAL 20 MINUTE)
                            OVER (PARTITION BY icao24 ORDER BY ts) AS leg FROM polls),
met AS (SELECT l.icao24, leg, list_sort(list(DISTINCT label)) AS labels
        FROM legs l JOIN matched m ON l.icao24 = m.icao24 AND l.ts = m.ts GROUP BY l.icao24, leg),
flown AS (SELECT l.icao24, leg, min(l.ts) AS start_ts, max(l.ts) AS end_ts, count(DISTINCT l.ts) AS polls,
                 count(DISTINCT cell) AS cells, max({_CLEAN_CALLSIGN}) AS callsign
          FROM legs l JOIN flight_states s ON l.icao24 = s.icao24 AND l.ts = s.ts GROUP BY l.icao24, leg)
SELECT f.icao24, start_ts, end_ts, polls, cells, callsign, coalesce(labels, []) AS labels
FROM flown f LEFT JOIN met ON f.icao24 = met.icao24 AND f.leg = met.leg
"""


def build_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legs each aircraft flew, with the cells it crossed and the weather it met."""
    return W.flight_legs(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_history"))


NEARBY_WEATHER_HITS_SQL = f"""
WITH fresh AS (SELECT cell, last_updated, weather, TRY_CAST(split_part(cell, '_', 2) AS INTEGER) AS q,
                      TRY_CAST(split_part(cell, '_', 3) AS INTEGER) AS r
               FROM cell_weather WHERE weather IS NOT NULL AND last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE),
cells AS (SELECT DISTINCT cell, TRY_CAST(split_part(cell, '_', 2) AS INTEGER) AS q,
                 TRY_CAST(split_part(cell, '_', 3) AS INTEGER) AS r
          FROM flight_states WHERE cell IS NOT NULL AND ts >= {AS_OF_SQL} - INTERVAL 1 HOUR),
offers AS (SELECT c.cell, f.cell AS weather_cell, last_updated AS weather_ts, weather,
                  CASE WHEN c.cell = f.cell THEN 0
                       ELSE greatest(abs(c.q - f.q), abs(c.r - f.r), abs(c.q - f.q + c.r - f.r)) END AS steps
           FROM cells c CROSS JOIN fresh f),
nearest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY steps, weather_cell) AS rn
                           FROM offers WHERE steps <= 5) WHERE rn = 1)
SELECT DISTINCT icao24, ts, s.cell, steps, weather_cell, weather_ts, weather
FROM flight_states s JOIN nearest n ON s.cell = n.cell WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR
"""


def nearby_weather_hits(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Aircraft of the last hour with the fresh weather nearest to them on the grid."""
    return W.nearby_weather_hits(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_weather"), as_of)


SUMMARISE_DAILY_WEATHER_SQL = f"""
WITH rows AS (
  SELECT cell, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN coalesce(units, 'standard') = 'standard' THEN {temp_sql('payload')}
              WHEN units = 'metric' THEN {temp_sql('payload')} + 273.15 END AS temp,
         CASE WHEN json_type(json_extract(payload, '$.weather[0].main')) = 'VARCHAR'
              THEN nullif(json_extract_string(payload, '$.weather[0].main'), '') END AS label
  FROM (SELECT DISTINCT * FROM weather_obs
        WHERE cell IS NOT NULL AND fetched_at IS NOT NULL AND CASE WHEN json_valid(payload) THEN true ELSE false END)),
top AS (SELECT cell, day, label, row_number() OVER (PARTITION BY cell, day ORDER BY count(*) DESC, label) AS rn
        FROM rows WHERE label IS NOT NULL GROUP BY cell, day, label)
SELECT r.cell, r.day, count(*) AS observations, min(temp) AS min_temp_k, avg(temp) AS mean_temp_k,
       max(temp) AS max_temp_k, any_value(top.label) AS label
FROM rows r LEFT JOIN top ON r.cell = top.cell AND r.day = top.day AND rn = 1 GROUP BY r.cell, r.day
"""


def summarise_daily_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The stored summary of raw weather by cell and day, which outlives the raw rows."""
    return E.summarise_daily_weather(_t(spark, tables_dir, "weather_obs"), as_of, _store(spark, "daily_weather"))


STALE_CELL_BACKLOG_SQL = f"""
WITH o AS (SELECT cell, fetched_at AT TIME ZONE 'UTC' AS t FROM weather_obs
           WHERE fetched_at < {AS_OF_SQL} AND json_valid(payload) AND cell IN (SELECT cell FROM cell_weather)),
days AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('day', min(t))::TIMESTAMP FROM o), TIMESTAMP '2026-02-09',
                                            INTERVAL 1 DAY)) AS DATE) AS day),
newest AS (SELECT day, c.cell, max(t) AS t FROM days CROSS JOIN cell_weather c
           LEFT JOIN o ON o.cell = c.cell AND t < day + INTERVAL 1 DAY GROUP BY day, c.cell)
SELECT day, count(*) FILTER (t < day + INTERVAL 1410 MINUTE) AS stale, count(*) FILTER (t IS NULL) AS never_fetched,
       count(*) FILTER (t IS NULL OR t < day + INTERVAL 1410 MINUTE) AS backlog
FROM newest GROUP BY day
"""


def stale_cell_backlog(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Cells due for a weather fetch at the end of each UTC day."""
    return W.stale_cell_backlog(_t(spark, tables_dir, "cell_weather"), _t(spark, tables_dir, "weather_obs"), as_of)


# --- conditions -------------------------------------------------------------------------------

CITY_CONDITIONS_SQL = f"""
WITH c AS (SELECT city_id, name, state, coalesce(cell, {cell_sql('lat', 'lon')}) AS cell FROM city_rows),
seen AS (SELECT cell, count(DISTINCT icao24) AS aircraft FROM flight_states
         WHERE ts >= {AS_OF_SQL} - INTERVAL 60 MINUTE GROUP BY cell)
SELECT city_id, name, state, c.cell, last_updated,
       CASE WHEN json_valid(weather) AND json_type(json_extract(weather, '$.weather[0].main')) = 'VARCHAR'
            THEN nullif(json_extract_string(weather, '$.weather[0].main'), '') END AS label,
       {temp_sql('weather')} AS temp_k, coalesce(aircraft, 0) AS aircraft
FROM c LEFT JOIN cell_weather w ON c.cell = w.cell LEFT JOIN seen ON c.cell = seen.cell
"""


def city_conditions(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Current weather and air traffic over every city."""
    return N.city_conditions(_t(spark, tables_dir, "city_rows"), _t(spark, tables_dir, "cell_weather"),
                             _t(spark, tables_dir, "flight_states"), as_of)


CURATE_WEATHER_SQL = f"""
SELECT cell, fetched_at,
       CASE WHEN json_type(json_extract(payload, '$.weather[0].main')) = 'VARCHAR'
            THEN nullif(json_extract_string(payload, '$.weather[0].main'), '') END AS label,
       {temp_sql('payload')} + CASE WHEN units = 'metric' THEN 273.15 ELSE 0 END AS temp_k,
       {', '.join(f"{number_sql('payload', path)} AS {name}" for name, path in N.MEASURES.items())}
FROM (SELECT DISTINCT * FROM weather_obs
      WHERE cell IS NOT NULL AND fetched_at IS NOT NULL AND coalesce(units, 'standard') IN ('standard', 'metric')
        AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
"""


def curate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather as a typed table; rows that can't be used are stored apart with a reason."""
    curated, _aside = E.curate_weather(_t(spark, tables_dir, "weather_obs"), _store(spark, "conditions"))
    return curated


WEATHER_TRAFFIC_EFFECT_SQL = f"""
WITH h AS (SELECT cell, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour, fetched_at, {label_report_sql('weather')} AS label
           FROM cell_history WHERE cell IS NOT NULL),
s AS (SELECT icao24, cell, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, on_ground FROM flight_states),
labels AS (SELECT cell, hour, label FROM (SELECT *, row_number() OVER (PARTITION BY cell, hour ORDER BY fetched_at DESC, label) AS rn FROM h)
           WHERE rn = 1 AND hour IN (SELECT hour FROM s)),
seen AS (SELECT cell, hour, count(DISTINCT icao24) AS aircraft FROM s WHERE NOT on_ground GROUP BY cell, hour),
t AS (SELECT l.cell, label, coalesce(aircraft, 0) AS aircraft FROM labels l LEFT JOIN seen ON l.cell = seen.cell AND l.hour = seen.hour),
clear AS (SELECT cell, avg(aircraft) AS clear FROM t WHERE label = 'Clear' GROUP BY cell)
SELECT label, count(*) AS hours, count(clear) AS compared, avg(aircraft) FILTER (clear IS NOT NULL) AS traffic, avg(clear) AS clear_traffic
FROM t LEFT JOIN clear ON t.cell = clear.cell GROUP BY label
"""


def weather_traffic_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether aircraft avoid bad weather: hourly traffic under each label beside clear hours of the same cells."""
    return N.weather_traffic_effect(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_history"))


RECOVER_MISSED_HITS_SQL = f"""
WITH missed AS (
  SELECT icao24, ts, cell, arg_max(callsign, k) AS callsign, arg_max(lat, k) AS lat, arg_max(lon, k) AS lon
  FROM (SELECT icao24, ts, cell, [callsign] AS callsign, [lat] AS lat, [lon] AS lon,
               row_number() OVER (PARTITION BY icao24, ts, cell ORDER BY callsign DESC NULLS LAST, lat DESC NULLS LAST,
                                                                        lon DESC NULLS LAST) * -1 AS k
        FROM flight_states s WHERE cell IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM cell_history h WHERE h.cell = s.cell
            AND h.fetched_at BETWEEN s.ts - INTERVAL 15 MINUTE AND s.ts + INTERVAL 15 MINUTE))
  GROUP BY icao24, ts, cell),
m AS (SELECT s.*, o.fetched_at AS weather_ts, o.payload AS weather, o.units,
             row_number() OVER (PARTITION BY icao24, ts, s.cell
                                ORDER BY abs(epoch_us(o.fetched_at) - epoch_us(ts)), o.fetched_at, o.payload DESC, o.units DESC NULLS LAST) AS rn
      FROM missed s JOIN weather_obs o ON o.cell = s.cell AND o.fetched_at BETWEEN ts - INTERVAL 15 MINUTE AND ts + INTERVAL 15 MINUTE
      WHERE CASE WHEN json_valid(o.payload) THEN true ELSE false END)
SELECT icao24, callsign[1] AS callsign, ts, lat[1] AS lat, lon[1] AS lon, cell, weather_ts, weather, {label_counts_sql('weather')} AS weather_kind,
       CASE WHEN coalesce(units, 'standard') = 'standard' THEN {temp_sql('weather')}
            WHEN units = 'metric' THEN {temp_sql('weather')} + 273.15 END AS weather_temp_k
FROM m WHERE rn = 1
"""


def recover_missed_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of states that the history has no weather for, found in the raw observations."""
    return E.recover_missed_hits(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_history"),
                                 _t(spark, tables_dir, "weather_obs"), _store(spark, "missed_hits"), _t(spark, tables_dir, "flight_hits"))


UPCOMING_WEATHER_SQL = f"""
WITH s AS (SELECT *, max(ts) OVER (PARTITION BY icao24) AS newest FROM flight_states
           WHERE ts BETWEEN {AS_OF_SQL} - INTERVAL 20 MINUTE AND {AS_OF_SQL}),
moved AS (SELECT icao24, minute, radians(lat) AS lat, lon, radians(heading) AS course,
                 velocity * (epoch({AS_OF_SQL}) + minute * 60 - epoch_us(ts) / 1e6) / 6371008.8 AS far
          FROM s, (SELECT unnest(range(16)) AS minute)
          WHERE ts = newest AND NOT on_ground AND {valid_sql('lat', 'lon')} AND isfinite(velocity) AND isfinite(heading)),
turned AS (SELECT *, greatest(-1, least(1, sin(lat) * cos(far) + cos(lat) * sin(far) * cos(course))) AS sine FROM moved),
places AS (SELECT icao24, minute, degrees(asin(sine)) AS lat,
                  lon + degrees(atan2(sin(course) * sin(far) * cos(lat), cos(far) - sin(lat) * sine)) AS lon FROM turned),
cells AS (SELECT icao24, min(minute) AS minute, {cell_sql('lat', 'lon')} AS cell
          FROM (SELECT icao24, minute, lat, CASE WHEN lon > 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS lon FROM places)
          GROUP BY ALL),
axes AS (SELECT icao24, min(minute) AS minute, CAST(split_part(cell, '_', 2) AS INTEGER) AS q, CAST(split_part(cell, '_', 3) AS INTEGER) AS r
         FROM cells GROUP BY ALL),
fresh AS (SELECT cell, last_updated, {label_report_sql('weather')} AS label, TRY_CAST(split_part(cell, '_', 2) AS INTEGER) AS q,
                 TRY_CAST(split_part(cell, '_', 3) AS INTEGER) AS r
          FROM cell_weather WHERE weather IS NOT NULL AND last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE)
SELECT icao24, f.cell, {AS_OF_SQL} + min(minute) * INTERVAL 1 MINUTE AS at, any_value(last_updated) AS weather_ts, any_value(label) AS label
FROM axes a JOIN fresh f ON abs(a.q - f.q) <= 5 AND abs(a.r - f.r) <= 5 AND abs(a.q - f.q + a.r - f.r) <= 5
GROUP BY icao24, f.cell
"""


def upcoming_weather(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Weather that each airborne aircraft comes near in the next 15 minutes."""
    return N.upcoming_weather(_t(spark, tables_dir, "flight_states"), _t(spark, tables_dir, "cell_weather"), as_of)


WEATHER_AREAS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT cell, json_extract_string(weather, '$.weather[0].main') AS label, TRY_CAST(split_part(cell, '_', 2) AS INTEGER) AS q,
         TRY_CAST(split_part(cell, '_', 3) AS INTEGER) AS r
  FROM cell_weather
  WHERE last_updated >= {AS_OF_SQL} - INTERVAL 60 MINUTE AND json_valid(weather)
    AND json_type(json_extract(weather, '$.weather[0].main')) = 'VARCHAR' AND json_extract_string(weather, '$.weather[0].main') <> ''),
links AS (SELECT a.cell, b.cell AS near FROM c a JOIN c b ON a.label = b.label
            AND abs(a.q - b.q) <= 5 AND abs(a.r - b.r) <= 5 AND abs(a.q - b.q + a.r - b.r) <= 5),
reached AS (SELECT cell, cell AS near FROM c UNION SELECT r.cell, l.near FROM reached r JOIN links l ON r.near = l.cell),
areas AS (SELECT cell, min(near) AS area FROM reached GROUP BY cell),
seen AS (SELECT area, count(DISTINCT icao24) AS aircraft FROM flight_states s JOIN areas a ON s.cell = a.cell
         WHERE ts >= {AS_OF_SQL} - INTERVAL 20 MINUTE GROUP BY area)
SELECT a.area, any_value(label) AS label, count(*) AS cells, coalesce(any_value(aircraft), 0) AS aircraft
FROM areas a JOIN c ON a.cell = c.cell LEFT JOIN seen ON a.area = seen.area GROUP BY a.area
"""


def weather_areas(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Neighbouring cells under the same weather as areas, with the aircraft inside them."""
    return Z.weather_areas(_t(spark, tables_dir, "cell_weather"), _t(spark, tables_dir, "flight_states"), as_of, _store(spark, "areas"))
