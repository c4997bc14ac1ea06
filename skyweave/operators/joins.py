"""Joins: key-set restriction, staleness, snapshot join and the nearest-time as-of join."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.columns import ts_lit
from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_center
from skyweave.operators.flatten import fresh_weather
from skyweave.operators.latest import one_per_key


def _micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str = "cell") -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in ``keys`` (a semi-join).

    The key set is made distinct first (combined map-side), so the side a semi-join
    builds or broadcasts is one row per key however often keys repeat.
    """
    return df.join(keys.select(on).distinct(), on, "left_semi")


def stale_active_cells(active: DataFrame, latest: DataFrame, as_of: datetime,
                       max_age: timedelta = timedelta(minutes=45)) -> DataFrame:
    """Active cells whose weather is unknown, never fetched, or older than ``as_of - max_age``.

    ``cell`` is unique in ``latest``, so the left join adds no rows.
    """
    cutoff = ts_lit(as_of - max_age)
    joined = active.select("cell").distinct().join(latest.select("cell", "last_updated"), "cell",
                                                   "left")
    return joined.filter(F.col("last_updated").isNull() | (F.col("last_updated") < cutoff))


def snapshot_join(states: DataFrame, latest: DataFrame, as_of: datetime,
                  max_age: timedelta = timedelta(minutes=60),
                  state_cols: Sequence[str] = ("icao24", "callsign", "ts")) -> DataFrame:
    """States joined to their cell's weather when it is fresh relative to ``as_of``.

    Freshness is measured from the run time, not the state time: an old state still
    joins and the weather may postdate it. The fresh side has one row per cell;
    AQE broadcasts it when its measured size allows and splits a hot cell otherwise.
    """
    fresh = fresh_weather(latest, as_of, max_age).select(
        "cell", F.col("last_updated").alias("weather_ts"), "weather")
    left = states.filter(F.col("cell").isNotNull()).select(*state_cols, "cell")
    return left.join(fresh, "cell", "inner").select(*state_cols, "cell", "weather_ts", "weather")


def nearest_asof_join(left: DataFrame, right: DataFrame, by: str = "cell", left_on: str = "ts",
                      right_on: str = "fetched_at", right_cols: Sequence[str] = ("weather",),
                      match_col: str = "weather_ts",
                      tolerance: timedelta = timedelta(minutes=15),
                      bucket: timedelta = timedelta(minutes=30),
                      dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """For each left row, the same-``by`` right row nearest in time within ``tolerance``.

    The tolerance is inclusive; at equal distance the earlier right row wins; among
    right rows with the same time the greatest by its columns. Left rows without a
    candidate are dropped; repeated left rows are kept unless ``dedupe_on`` names
    the columns of a left key, in which case one row per key is returned (the
    greatest by its other columns).

    Only the distinct (key, time) pairs of both sides are matched, see
    :func:`nearest_times`. Rows then join the match of their own pair, and the right
    row of the matched one. So rows are never sorted in time, however many share a
    key and an instant, and adaptive execution can split a busy pair.
    """
    rows = left.filter(F.col(by).isNotNull() & F.col(left_on).isNotNull())
    if dedupe_on:
        rows = one_per_key(rows, list(dict.fromkeys([by, *dedupe_on])))
    seen = right.filter(F.col(by).isNotNull() & F.col(right_on).isNotNull())
    matches = nearest_times(rows.select(F.col(by).alias("_k"), F.col(left_on).alias("_t")),
                            seen.select(F.col(by).alias("_k"), F.col(right_on).alias("_t")),
                            tolerance, bucket)
    answers = seen.groupBy(F.col(by).alias("_rk"), F.col(right_on).alias("_rt")).agg(
        F.max(F.struct(*right_cols)).alias("_r"))
    matched = rows.join(matches, (F.col(by) == F.col("_k")) & (F.col(left_on) == F.col("_t"))) \
        .join(answers, (F.col(by) == F.col("_rk")) & (F.col("_match") == F.col("_rt")))
    return matched.select(*left.columns, F.col("_match").alias(match_col),
                          *[F.col("_r").getField(c).alias(c) for c in right_cols])


def nearest_times(times: DataFrame, observed: DataFrame, tolerance: timedelta,
                  bucket: timedelta) -> DataFrame:
    """For each distinct (_k, _t) of ``times``, the nearest ``observed`` time of that key as ``_match``.

    Pairs without one within ``tolerance`` are left out. Both sides are shuffled on
    (key, time bucket), each observed time into every bucket within its reach; there a
    running greatest earlier time and a running least later one are the candidates.
    A busy key is spread over its buckets.
    """
    tol, width = _micros(tolerance), max(_micros(bucket), 1)
    at = F.unix_micros("_t")
    asked = times.distinct().select("_k", at.alias("_at"), F.floor(at / width).alias("_b"), F.lit(True).alias("_asks"))
    offered = observed.distinct().select("_k", at.alias("_at"), F.explode(F.sequence(
        F.floor((at - tol) / width), F.floor((at + tol) / width))).alias("_b"), F.lit(False).alias("_asks"))
    offer = F.when(~F.col("_asks"), F.col("_at"))
    bucketed = Window.partitionBy("_k", "_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At equal times the observed one sorts first in both directions.
    both = asked.unionByName(offered) \
        .withColumn("_before", F.max(offer).over(bucketed.orderBy(F.asc("_at"), F.asc("_asks")))) \
        .withColumn("_after", F.min(offer).over(bucketed.orderBy(F.desc("_at"), F.asc("_asks"))))
    earlier, later = F.col("_at") - F.col("_before"), F.col("_after") - F.col("_at")
    nearest = F.when(later.isNull() | (earlier <= later), F.col("_before")).otherwise(F.col("_after"))
    return both.filter("_asks").withColumn("_match", nearest).filter(F.abs(F.col("_match") - F.col("_at")) <= tol) \
        .select("_k", F.timestamp_micros("_at").alias("_t"), F.timestamp_micros("_match").alias("_match"))


# Tags stored on raw rows made by a refresh: the weather units requested (Kelvin)
# and the name of the weather feed.
REFRESH_UNITS = "standard"
REFRESH_SOURCE = "openweather_current"


def observe_cells(plan: DataFrame, feed: DataFrame, as_of: datetime, units: str = REFRESH_UNITS,
                  source: str = REFRESH_SOURCE, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """One landed observation per planned cell, wrapped as a raw weather row.

    ``feed`` holds landed responses (raw weather rows); a cell's answer is the newest of
    them that has a payload and came by ``as_of``. Cells without one drop out. The feed
    is restricted to planned cells first, so only their payloads are compared. The
    sample point is the cell's centre.
    """
    usable = feed.filter(F.col("payload").isNotNull() & F.col("cell").isNotNull()
                         & (F.col("fetched_at") <= ts_lit(as_of))).select("cell", "fetched_at", "payload")
    answers = restrict_to_keys(usable, plan).groupBy("cell").agg(F.max(F.struct("fetched_at", "payload")).alias("_a"))
    centre = cell_center("cell", grid)
    return answers.select(
        "cell", centre.getField("lat").alias("lat"), centre.getField("lon").alias("lon"),
        F.lit(units).alias("units"), F.lit(source).alias("source"),
        ts_lit(as_of).alias("fetched_at"), F.col("_a.payload").alias("payload"))
