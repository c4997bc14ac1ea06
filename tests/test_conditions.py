"""Weather as flights and cities meet it, with rows and results worked out by hand."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from skyweave import schemas
from skyweave.operators import conditions
from skyweave.plans import areas, jobs
from skyweave.sinks.store import TableStore

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)


def test_every_raw_row_is_curated_or_set_aside(spark, tmp_root):
    # Payloads made up for the test.
    good = ' {"weather":[{"main":"Rain"}],"main":{"temp":7,"humidity":"80"},"wind":{"speed":3.5},"clouds":5}'
    rows = [("a", "metric", AS_OF, good), ("a", "metric", AS_OF, good), ("a", None, AS_OF, "{}"), (None, None, AS_OF, "{}"),
            ("a", None, None, "{}"), ("a", "imperial", AS_OF, "{}"), ("a", None, AS_OF, "[{}]"), ("a", None, AS_OF, '{"x":'), ("a", None, AS_OF, None)]
    raw = spark.createDataFrame([(cell, 0.0, 0.0, units, None, when, payload) for cell, units, when, payload in rows], schemas.WEATHER_OBS)
    curated, aside = jobs.curate_weather(raw, TableStore(spark, tmp_root))
    assert sorted(((r.label, r.temp_k, r.humidity, r.wind_speed, r.clouds) for r in curated.collect()), key=str) == [
        ("Rain", 280.15, None, 3.5, None), (None, None, None, None, None)]
    assert sorted(r.reason for r in aside.collect()) == ["no cell", "no time", *["payload is no JSON object"] * 3, "unknown units"]


def test_aircraft_fly_on_along_a_great_circle(spark):
    states = spark.createDataFrame([("east", AS_OF, 0.0, 179.9, 1000.0, 90.0), ("north", AS_OF - timedelta(minutes=1), 40.0, -100.0, 250.0, 0.0)],
                                   "icao24 string, ts timestamp, lat double, lon double, velocity double, heading double")
    ahead = conditions.positions_ahead(states, AS_OF, 15)
    assert ahead.count() == 32 and ahead.where("cell is null").count() == 0
    q = F.split("cell", "_")[1].cast("int")
    first, last = (ahead.where(f"icao24 = 'east' and minute = {m}").select(q).first()[0] for m in (0, 15))
    assert first > 2000 and last < -2000  # over the date line


def test_areas_follow_long_chains(spark, tmp_root):
    names = [f"{k:03}" for k in range(150)]
    random.Random(4).shuffle(names)
    cells = spark.createDataFrame([(name, "Rain") for name in names], "cell string, label string")
    chains = [(a, b) for k, (a, b) in enumerate(zip(names, names[1:], strict=False)) if k != 99]
    links = spark.createDataFrame(chains + [(b, a) for a, b in chains], "cell string, near string")
    found = {r.cell: r.area for r in areas.join_areas(cells, links, TableStore(spark, tmp_root)).collect()}
    assert found == {name: min(names[:100]) if k < 100 else min(names[100:]) for k, name in enumerate(names)}


def test_hits_missing_from_the_history_are_recovered_once(spark, tmp_root):
    states = spark.createDataFrame([("a", "A ", AS_OF, 1.0, 2.0, "c"), ("a", "A ", AS_OF, 1.0, 2.0, "c"), ("b", None, AS_OF, 1.0, 2.0, "d")],
                                   "icao24 string, callsign string, ts timestamp, lat double, lon double, cell string")
    history = spark.createDataFrame([("d", AS_OF - timedelta(minutes=15), "{}")], schemas.CELL_HISTORY)
    payload = '{"weather":[{"main":""}],"main":{"temp":10}}'  # made up for the test
    raw = spark.createDataFrame([(c, 0.0, 0.0, "metric", None, AS_OF, payload) for c in "cd"], schemas.WEATHER_OBS)
    store = TableStore(spark, tmp_root)
    for _ in range(2):
        jobs.recover_missed_hits(states, history, raw, store)
    assert [(r.icao24, r.weather_kind, r.weather_temp_k) for r in jobs.read_hits(store).collect()] == [("a", "", 283.15)]
