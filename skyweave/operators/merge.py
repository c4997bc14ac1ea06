"""Keyed merges of curated tables, computed as joins so reruns are idempotent.

Parquet tables cannot be updated in place, so each merge returns the merged
table as a DataFrame; :mod:`skyweave.sinks.store` writes it as a new version.
A presence flag (not ``coalesce``) decides which side wins, so an update can
overwrite a value with NULL.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.operators.latest import latest_per_key, one_per_key

CITY_ATTRS = ("name", "state", "country", "lat", "lon")


def _pick(cols: Sequence[str], updated: str = "_u") -> list:
    return [F.when(F.col(updated), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in cols]


def upsert_cities(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge curated city rows into the city table by ``city_id``.

    A city with updates takes its five attributes from one of them (NULL values
    included); its ``cell`` stays as stored, NULL for a new city. Nothing is deleted.
    """
    folded = updates.groupBy("city_id").agg(
        F.max(F.struct(*[F.col(c) for c in CITY_ATTRS])).alias("_a"))
    u = folded.select("city_id", *[F.col("_a").getField(c).alias(c) for c in CITY_ATTRS],
                      F.lit(True).alias("_in")).alias("u")
    t = target.select("city_id", *CITY_ATTRS, "cell").alias("t")
    joined = t.join(u, F.col("t.city_id") == F.col("u.city_id"), "full_outer") \
        .withColumn("_u", F.coalesce(F.col("u._in"), F.lit(False)))
    return joined.select(F.coalesce(F.col("t.city_id"), F.col("u.city_id")).alias("city_id"),
                         *_pick(CITY_ATTRS), F.col("t.cell").alias("cell"))


def seed_cells(latest: DataFrame, cells: DataFrame) -> DataFrame:
    """Add every non-NULL cell missing from ``latest`` with NULL time and weather."""
    new = cells.select("cell").filter(F.col("cell").isNotNull()).distinct() \
        .join(latest.select("cell"), "cell", "left_anti")
    return latest.unionByName(new, allowMissingColumns=True)


def upsert_payloads(target: DataFrame, updates: DataFrame, key: str = "cell",
                    payload: str = "payload", ts: str = "fetched_at",
                    target_payload: str = "weather", target_ts: str = "last_updated") -> DataFrame:
    """Replace payload and time per key with the newest update; insert new keys.

    The update wins even when it is older than the stored row (last write wins).
    Among updates tied on time the greatest payload wins.
    """
    usable = updates.filter(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(payload).isNotNull())
    newest = latest_per_key(usable.select(key, ts, payload), key, ts)
    return replace_payloads(target, newest, key, payload, ts, target_payload, target_ts)


def replace_payloads(target: DataFrame, newest: DataFrame, key: str = "cell",
                     payload: str = "payload", ts: str = "fetched_at",
                     target_payload: str = "weather", target_ts: str = "last_updated") -> DataFrame:
    """:func:`upsert_payloads` for updates that hold each key once, with its time and payload."""
    u = newest.select(F.col(key), F.col(ts).alias(target_ts), F.col(payload).alias(target_payload),
                      F.lit(True).alias("_in")).alias("u")
    t = target.select(key, target_ts, target_payload).alias("t")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer") \
        .withColumn("_u", F.coalesce(F.col("u._in"), F.lit(False)))
    return joined.select(F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key),
                         *_pick([target_ts, target_payload]))


HIT_KEY = ("icao24", "ts", "cell")


def upsert_hits(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge hits by (icao24, ts, cell): updates overwrite, but keep a known callsign.

    Each key takes its row with the newest ``weather_ts`` from the updates if they have
    it, else from the target, and in the same way the newest callsign that isn't NULL.
    Ties go to the greatest values. Both sides meet in one aggregation, which combines
    rows before the shuffle and treats NULLs in a key as equal.
    """
    cols = target.columns
    both = target.withColumn("_new", F.lit(False)).unionByName(updates.select(*cols).withColumn("_new", F.lit(True)))
    others = [c for c in cols if c not in HIT_KEY and c != "callsign"]
    recency = [F.col("_new"), F.col("weather_ts").isNotNull(), F.col("weather_ts")]
    newest = F.struct(*recency, *[F.col(c) for c in others if c != "weather_ts"])
    named = F.when(F.col("callsign").isNotNull(), F.struct(*recency, F.col("callsign")))
    merged = both.groupBy(*HIT_KEY).agg(F.max(newest).alias("_r"), F.max(named).getField("callsign").alias("callsign"))
    return merged.select(*[F.col("_r").getField(c).alias(c) if c in others else F.col(c) for c in cols])


def new_keys_only(rows: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is absent from ``target``, one per key: what an idempotent append adds.

    A NULL key part equals another NULL, so such rows aren't added again either.
    """
    new, old = one_per_key(rows, key).alias("n"), target.select(*key).alias("o")
    same = reduce(Column.__and__, [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in key])
    return new.join(old, same, "left_anti")
