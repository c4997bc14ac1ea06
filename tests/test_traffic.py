"""Reports on aircraft and weather, with rows and results worked out by hand."""

from datetime import date, datetime, timedelta, timezone

from skyweave import schemas
from skyweave.operators import traffic
from skyweave.plans import jobs
from skyweave.plans.refresh import ensure_tables
from skyweave.sinks.store import TableStore

T0 = datetime(2026, 2, 9, 22, 0, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def weather(label: str, temp: float = 280.0) -> str:
    return '{"weather":[{"main":"%s"}],"main":{"temp":%s}}' % (label, temp)


def history(spark, rows):
    return spark.createDataFrame(rows, schemas.CELL_HISTORY)


def test_equal_callsigns_share_a_rank(spark):
    names = ["AAA ", "AAA", "BBB", "\tBBB", "CCC", None, " ", "UNKNOWN"]
    states = spark.createDataFrame([(name, at(1), "c") for name in names] + [("far", at(16), "c"), ("cell", at(1), None)],
                                   "callsign string, ts timestamp, cell string")
    # Two observations of one time: the label that sorts first counts.
    got = traffic.callsign_weather_exposure(states, history(spark, [("c", at(0), weather("Snow")), ("c", at(0), weather("Rain"))]))
    assert sorted(map(tuple, got.collect())) == [("AAA", "Rain", 2, 2), ("BBB", "Rain", 2, 2), ("CCC", "Rain", 1, 4), ("UNKNOWN", "Rain", 3, 1)]


def test_speeds_are_compared_within_cells(spark):
    rows = [("c", 0, 100.0), ("c", 1, 120.0), ("c", 30, 80.0), ("c", 30, 80.0), ("d", 0, 50.0), ("c", 0, float("nan")), ("c", 0, None)]
    states = spark.createDataFrame([(cell, at(t), v, False) for cell, t, v in rows] + [("c", at(0), 5.0, True), ("c", at(0), 5.0, None)],
                                   "cell string, ts timestamp, velocity double, on_ground boolean")
    seen = history(spark, [("c", at(0), weather("Clear")), ("c", at(30), weather("Rain")), ("d", at(0), weather("Rain")), ("e", at(0), None)])
    got = {r.label: tuple(r)[1:] for r in traffic.weather_speed_effect(states, seen).collect()}
    assert got == {"Clear": (2, 2, 110.0, 110.0), "Rain": (2, 1, 80.0, 110.0)}


def test_a_pause_of_over_20_minutes_begins_a_leg(spark):
    rows = [(0, "c", None), (0, "c", None), (20, "d", " AB1 "), (41, None, "")]
    states = spark.createDataFrame([("a", at(t), cell, name) for t, cell, name in rows],
                                   "icao24 string, ts timestamp, cell string, callsign string")
    seen = history(spark, [("c", at(5), weather("Rain")), ("d", at(19), weather("Clear"))])
    got = sorted(traffic.flight_legs(states, seen).selectExpr(
        "unix_seconds(start_ts)", "unix_seconds(end_ts)", "polls", "cells", "callsign", "labels").collect())
    first, second, third = (int(at(t).timestamp()) for t in (0, 20, 41))
    assert list(map(tuple, got)) == [(first, second, 2, 2, "AB1", ["Clear", "Rain"]), (third, third, 1, 0, None, [])]


def test_nearby_weather_reaches_five_steps(spark):
    as_of = at(60)
    cells = ["6_0_0", "6_5_0", "6_6_0", "6_3_3", "6_3_-3", "elsewhere", "6_5_0", None]
    states = spark.createDataFrame([("a", at(30), cell) for cell in cells] + [("old", at(-1), "6_0_0")], "icao24 string, ts timestamp, cell string")
    latest = spark.createDataFrame([("6_0_0", at(30), "w"), ("elsewhere", at(0), "v"), ("6_6_0", at(-1), "stale"), ("6_3_3", at(30), None)],
                                   schemas.CELL_WEATHER)
    got = traffic.nearby_weather_hits(states, latest, as_of).select("cell", "steps", "weather_cell", "weather").collect()
    assert sorted(map(tuple, got)) == [("6_0_0", 0, "6_0_0", "w"), ("6_3_-3", 3, "6_0_0", "w"), ("6_5_0", 5, "6_0_0", "w"),
                                       ("elsewhere", 0, "elsewhere", "v")]


def raw(spark, rows):
    return spark.createDataFrame([(cell, 0.0, 0.0, units, None, when, payload) for cell, units, when, payload in rows], schemas.WEATHER_OBS)


def test_backlog_counts_each_day_end(spark):
    def on(day, hour, minute=0):
        return datetime(2026, 2, day, hour, minute, tzinfo=timezone.utc)
    latest = spark.createDataFrame([(cell, None, None) for cell in "abc"], schemas.CELL_WEATHER)
    rows = [("a", on(1, 23, 30)), ("b", on(1, 12)), ("b", on(1, 12)), ("a", on(3, 23, 59)), ("x", on(1, 1)), ("c", on(4, 0)), ("c", None)]
    seen = raw(spark, [(cell, None, when, "{}") for cell, when in rows] + [("c", None, on(1, 1), "{broken")])
    got = traffic.stale_cell_backlog(latest, seen, on(4, 0)).orderBy("day").collect()
    assert list(map(tuple, got)) == [(date(2026, 2, 1), 1, 1, 2), (date(2026, 2, 2), 2, 1, 3), (date(2026, 2, 3), 1, 1, 2)]
    assert traffic.stale_cell_backlog(latest, seen.limit(0), on(4, 0)).count() == 0


def test_daily_summary_outlives_its_raw_rows(spark, tmp_root):
    store, noon = TableStore(spark, tmp_root), datetime(2026, 1, 5, 12, tzinfo=timezone.utc)
    rows = [("c", "standard", noon, weather("Rain", 280.0)), ("c", "metric", noon + timedelta(hours=2), weather("Clear", 10.0)),
            ("c", "imperial", noon + timedelta(hours=3), weather("", 50.0)), ("c", None, noon, "not json")]
    first = jobs.summarise_daily_weather(raw(spark, rows + rows[:1]), noon + timedelta(days=1), store).collect()
    assert list(map(tuple, first)) == [("c", date(2026, 1, 5), 3, 280.0, 281.575, 283.15, "Clear")]
    # A month later the morning's rows are gone; new days are added all the same.
    later = raw(spark, rows[1:2] + [("c", None, noon + timedelta(days=20), weather("Snow", 270.0))])
    second = jobs.summarise_daily_weather(later, noon + timedelta(days=30, hours=1), store).orderBy("day").collect()
    assert second[0] == first[0]
    assert tuple(second[1]) == ("c", date(2026, 1, 25), 1, 270.0, 270.0, 270.0, "Snow")


def test_table_setup_adds_the_cell_column_and_keeps_rows(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    store.replace("cities", spark.createDataFrame([(1, "A", None, "US", float("nan"), 2.0)], "city_id long, name string, state string, country string, lat double, lon double"))
    ensure_tables(store)
    version = store.current("cities")
    ensure_tables(store)
    assert store.current("cities") == version
    assert [str(tuple(r)) for r in store.read("cities").collect()] == ["(1, 'A', None, 'US', nan, 2.0, None)"]
    for name, schema in {"weather_latest": schemas.CELL_WEATHER, "weather_history": schemas.CELL_HISTORY}.items():
        assert store.read(name).columns == schema.fieldNames() and store.read(name).isEmpty()
    hits = jobs.hits_table(store)
    assert hits.exists() and hits.read().isEmpty()
