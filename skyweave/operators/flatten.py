"""Projections, trailing time filters and flattening of nested snapshots."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.functions.columns import (
    clean_callsign,
    epoch_to_timestamp,
    hour_text,
    ts_lit,
    utc_date,
    utc_date_text,
    utc_hour,
)
from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_of


def with_document_id(docs: DataFrame) -> DataFrame:
    """Set ``_id`` to ``id`` where ``_id`` is NULL; every other column unchanged."""
    return docs.withColumn("_id", F.coalesce(F.col("_id"), F.col("id")))


def curate_cities(docs: DataFrame, country: str = "US", require_coords: bool = True) -> DataFrame:
    """City documents of one country flattened into city rows.

    The country match is exact. With ``require_coords`` a document needs a
    non-NULL ``coord`` with non-NULL lat and lon; NaN or out-of-range values are
    not NULL and stay, since validity is judged when cells are assigned.
    """
    keep = F.col("country") == F.lit(country)
    if require_coords:
        keep = keep & F.col("coord").isNotNull() & F.col("coord.lat").isNotNull() \
            & F.col("coord.lon").isNotNull()
    return docs.filter(keep).select(
        F.col("id").alias("city_id"), "name", "state", "country",
        F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"))


def within_lookback(df: DataFrame, ts_col: str, as_of: datetime, interval: timedelta,
                    inclusive: bool = True) -> DataFrame:
    """Rows with ``ts_col`` at or after ``as_of - interval``; no upper bound.

    With ``inclusive=False`` the row must be strictly later than the cutoff.
    The cutoff is a literal, so the predicate reaches the Parquet scan.
    """
    cutoff = ts_lit(as_of - interval)
    cond = F.col(ts_col) >= cutoff if inclusive else F.col(ts_col) > cutoff
    return df.filter(cond)


def _vector_field(states_elem: Column, index: int, to_type: str) -> Column:
    # F.get tolerates short arrays; try_cast turns unparsable text into NULL.
    return F.get(states_elem, index).try_cast(to_type)


def explode_state_vectors(snapshots: DataFrame, keep_bbox: bool = True) -> DataFrame:
    """One typed row per positional state array of every snapshot.

    Positions: 0 icao24, 1 callsign (untrimmed), 5 lon, 6 lat, 7 baro_altitude,
    8 on_ground, 9 velocity, 10 heading, 11 vert_rate, 13 geo_altitude. A NULL
    ``states`` yields no rows; NULL positions are kept.
    """
    s = F.col("_s")
    cols = [
        epoch_to_timestamp("time").alias("ts"),
        F.get(s, 0).alias("icao24"),
        F.get(s, 1).alias("callsign"),
        _vector_field(s, 6, "double").alias("lat"),
        _vector_field(s, 5, "double").alias("lon"),
        _vector_field(s, 8, "boolean").alias("on_ground"),
        _vector_field(s, 9, "double").alias("velocity"),
        _vector_field(s, 10, "double").alias("heading"),
        _vector_field(s, 11, "double").alias("vert_rate"),
        _vector_field(s, 13, "double").alias("geo_altitude"),
        _vector_field(s, 7, "double").alias("baro_altitude"),
    ]
    if keep_bbox:
        cols = [F.col("bbox_id")] + cols
    return snapshots.select("bbox_id", "time", F.explode("states").alias("_s")).select(*cols)


def states_with_cells(flat: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Flattened vectors in the states-table layout, with the grid cell of each position."""
    return flat.select("ts", "icao24", "callsign", "lat", "lon",
                       cell_of("lat", "lon", grid).alias("cell"),
                       "on_ground", "velocity", "heading", "vert_rate", "geo_altitude",
                       "baro_altitude")


def explode_state_records(snapshots: DataFrame) -> DataFrame:
    """One row per keyed state object with both coordinates present.

    Latitude 0 is a position and stays. Callsigns are cleaned; a NULL ``states``
    yields no rows.
    """
    e = F.col("_e")
    return (snapshots.select("region_code", "t", F.explode("states").alias("_e"))
            .filter(e.getField("latitude").isNotNull() & e.getField("longitude").isNotNull())
            .select("region_code", "t",
                    e.getField("icao24").alias("icao24"),
                    clean_callsign(e.getField("callsign")).alias("callsign"),
                    e.getField("latitude").alias("lat"),
                    e.getField("longitude").alias("lon"),
                    e.getField("velocity").alias("velocity"),
                    e.getField("vertical_rate").alias("vert_rate"),
                    e.getField("on_ground").alias("on_ground")))


def filter_states(states: DataFrame, bbox: Sequence[float | None] | None = None,
                  icao24: Sequence[str] | None = None, time: datetime | None = None) -> DataFrame:
    """Select states the way the position service's request options do.

    ``bbox`` is ``(lamin, lomin, lamax, lomax)`` and applies only when all four
    are given, bounds included. An empty or missing id list means no id filter.
    ``time`` keeps the states of exactly that snapshot time.
    """
    out = states
    if bbox is not None and len(bbox) == 4 and all(b is not None for b in bbox):
        lamin, lomin, lamax, lomax = bbox
        out = out.filter(F.col("lat").between(lamin, lamax) & F.col("lon").between(lomin, lomax))
    if icao24:
        out = out.filter(F.col("icao24").isin(list(icao24)))
    if time is not None:
        out = out.filter(F.col("ts") == ts_lit(time))
    return out


def fresh_weather(latest: DataFrame, as_of: datetime,
                  max_age: timedelta = timedelta(minutes=60)) -> DataFrame:
    """Latest-weather rows updated at or after ``as_of - max_age`` (later ones too)."""
    return latest.filter(F.col("last_updated").isNotNull()
                         & (F.col("last_updated") >= ts_lit(as_of - max_age)))


def payload_updates(raw: DataFrame, as_of: datetime, key: str = "cell",
                    payload: str = "payload", ts: str = "fetched_at") -> DataFrame:
    """Merge input from raw rows: NULL times become ``as_of``; rows lacking key or payload go."""
    return (raw.filter(F.col(key).isNotNull() & F.col(payload).isNotNull())
            .select(key, F.coalesce(F.col(ts), ts_lit(as_of)).alias(ts), payload))


def with_time_partitions(df: DataFrame, ts_col: str = "ts", typed: bool = False,
                         names: tuple[str, str] | None = None) -> DataFrame:
    """Add UTC partition values of ``ts_col``, whatever the session time zone.

    Text form: ``dt`` ('yyyy-MM-dd') and two-digit ``hour``; typed form: ``date``
    (DateType) and ``hour`` (0..23). ``names`` overrides the two column names.
    """
    if typed:
        date_name, hour_name = names or ("date", "hour")
        return df.withColumn(date_name, utc_date(ts_col)).withColumn(hour_name, utc_hour(ts_col))
    date_name, hour_name = names or ("dt", "hour")
    return df.withColumn(date_name, utc_date_text(ts_col)).withColumn(hour_name, hour_text(ts_col))
