"""Queries without reference SQL: newest snapshots, snapshot hits, approximate coverage."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from skyweave import schemas
from skyweave.operators.latest import latest_snapshots
from skyweave.plans import jobs as E
from skyweave.sinks.store import TableStore
from skyweave.sources.readers import read_table

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)
T1, T2 = AS_OF - timedelta(minutes=20), AS_OF - timedelta(minutes=5)


def state(icao, callsign, lat, lon):
    return (icao, callsign, lat, lon, 100.0, 0.0, False)


def test_newest_snapshot_per_region_null_region_is_a_group(spark):
    snaps = spark.createDataFrame([("C1", T1, [state("a", "X", 40.0, -100.0)]), ("C1", T2, None),
                                   (None, T1, []), (None, T2, [state("b", None, 0.0, -100.0)])],
                                  schemas.KEYED_SNAPSHOTS)
    got = {r.region_code: r for r in latest_snapshots(snaps).collect()}
    assert set(got) == {"C1", None}
    assert got["C1"].states is None and got[None].states[0].icao24 == "b"


def test_snapshot_hits_clean_place_and_join_fresh_weather(spark, tmp_root):
    from skyweave.functions.grid import cell_of

    cell = spark.range(1).select(cell_of(F.lit(40.0), F.lit(-100.0))).first()[0]
    snaps = spark.createDataFrame(
        [("C1", T1, [state("old", "OLD", 40.0, -100.0)]),
         ("C1", T2, [state("a", " AAL1 ", 40.0, -100.0), state("a", None, 40.0, -100.0),
                     state("b", "  ", 40.0, -100.0), state("c", "C", None, -100.0),
                     state("d", "D", 95.0, -100.0), state("e", "E", 10.0, 10.0)])],
        schemas.KEYED_SNAPSHOTS)
    latest = spark.createDataFrame([(cell, AS_OF - timedelta(minutes=59), '{"weather":[{"main":"Rain"}]}'),
                                    ("6_0_0", AS_OF, "{}")], schemas.CELL_WEATHER)
    store = TableStore(spark, tmp_root)
    got = {r.icao24: r for r in E.build_snapshot_hits(snaps, latest, AS_OF, store).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].callsign == "AAL1" and got["b"].callsign is None and got["a"].cell == cell
    stored = {r.icao24: r.weather_kind for r in E.hits_table(store).read().collect()}
    assert stored == {"a": "Rain", "b": "Rain"}
    # Rerunning the same snapshot changes nothing.
    E.build_snapshot_hits(snaps, latest, AS_OF, store)
    assert E.hits_table(store).read().count() == 2
