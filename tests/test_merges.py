"""Keyed merges: who wins, what is kept, and applying twice equals once."""

from datetime import datetime, timezone

from skyweave import schemas
from skyweave.operators import merge as M
from skyweave.plans import queries as Q
from skyweave.sources.readers import read_table

T = datetime(2026, 2, 9, 12, tzinfo=timezone.utc)
T2 = datetime(2026, 2, 9, 13, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_city_update_overwrites_with_null_and_keeps_cell(spark):
    target = spark.createDataFrame([(1, "A", "TX", "US", 30.0, -97.0, "6_1_1"),
                                    (2, "B", "OK", "US", 35.0, -98.0, "6_2_2")], schemas.CITY_ROWS)
    updates = spark.createDataFrame([(1, "A2", None, "US", 31.0, -97.5), (3, "C", "KS", "US", 38.0, -99.0)],
                                    "city_id long, name string, state string, country string, lat double, lon double")
    got = rows(M.upsert_cities(target, updates))
    assert got == [(1, "A2", None, "US", 31.0, -97.5, "6_1_1"),
                   (2, "B", "OK", "US", 35.0, -98.0, "6_2_2"),
                   (3, "C", "KS", "US", 38.0, -99.0, None)]


def test_seed_leaves_existing_cells_alone(spark):
    latest = spark.createDataFrame([("6_1_1", T, '{"a":1}')], schemas.CELL_WEATHER)
    cells = spark.createDataFrame([("6_1_1",), ("6_2_2",), (None,), ("6_2_2",)], "cell string")
    got = rows(M.seed_cells(latest, cells))
    assert got == [("6_1_1", T.replace(tzinfo=None), '{"a":1}'), ("6_2_2", None, None)]


def test_older_update_still_wins(spark):
    latest = spark.createDataFrame([("6_1_1", T2, "new")], schemas.CELL_WEATHER)
    updates = spark.createDataFrame([("6_1_1", T, "old")], "cell string, fetched_at timestamp, payload string")
    got = rows(M.upsert_payloads(latest, updates))
    assert got == [("6_1_1", T.replace(tzinfo=None), "old")]


def test_hit_update_keeps_known_callsign(spark):
    target = spark.createDataFrame([("ab", "A", T, 1.0, 2.0, "c", T, "w1", None, None)], schemas.FLIGHT_HITS)
    update = spark.createDataFrame([("ab", None, T, 1.0, 2.0, "c", T2, "w2", None, None)], schemas.FLIGHT_HITS)
    got = rows(M.upsert_hits(target, update))
    assert got == [("ab", "A", T.replace(tzinfo=None), 1.0, 2.0, "c", T2.replace(tzinfo=None), "w2", None, None)]


def test_hit_updates_fold_newest_row_and_last_known_callsign(spark):
    target = spark.createDataFrame([], schemas.FLIGHT_HITS)
    updates = spark.createDataFrame([("ab", "X", T, 1.0, 2.0, "c", T, "w1", None, None),
                                     ("ab", None, T, 1.0, 2.0, "c", T2, "w2", None, None)], schemas.FLIGHT_HITS)
    got = rows(M.upsert_hits(target, updates))
    assert got == [("ab", "X", T.replace(tzinfo=None), 1.0, 2.0, "c", T2.replace(tzinfo=None), "w2", None, None)]


def test_merges_are_idempotent(spark, sf001):
    latest = read_table(spark, sf001, "cell_weather")
    raw = read_table(spark, sf001, "weather_obs")
    once = M.upsert_payloads(latest, raw).cache()
    assert rows(M.upsert_payloads(once, raw)) == rows(once)
    cities = Q.upsert_cities(spark, sf001).cache()
    from skyweave.operators.flatten import curate_cities
    again = M.upsert_cities(cities, curate_cities(read_table(spark, sf001, "city_docs")))
    assert rows(again) == rows(cities)
    hits = read_table(spark, sf001, "flight_hits")
    merged = M.upsert_hits(hits, hits).cache()
    assert rows(M.upsert_hits(merged, hits)) == rows(merged)


def test_hits_merge_rewrites_only_touched_days(spark, tmp_root):
    import os
    from datetime import timedelta

    from skyweave.plans import jobs as E
    from skyweave.sinks.store import TableStore

    store = TableStore(spark, tmp_root)
    day1, day2 = T - timedelta(days=3), T
    old = spark.createDataFrame([("a", "A", day1, 1.0, 2.0, "c", day1, '{"x":1}', None, None),
                                 ("b", "B", day2, 1.0, 2.0, "c", day2, '{"x":2}', None, None)],
                                schemas.FLIGHT_HITS)
    E.merge_hits(store, old)
    folder = f"{tmp_root}/hits_by_day/dt={day1.date()}"
    before = sorted(os.listdir(folder))
    update = spark.createDataFrame([("b", None, day2, 1.0, 2.0, "c", day2 + timedelta(minutes=5),
                                     '{"weather":[{"main":"Rain"}]}', None, None)], schemas.FLIGHT_HITS)
    E.merge_hits(store, update)
    E.merge_hits(store, update)
    assert sorted(os.listdir(folder)) == before
    got = {r.icao24: (r.callsign, r.weather_kind) for r in E.hits_table(store).read().collect()}
    assert got == {"a": ("A", None), "b": ("B", "Rain")}


def test_hits_from_before_are_read_by_touched_day(spark, tmp_root):
    from datetime import timedelta

    from skyweave.plans import jobs as E
    from skyweave.sinks.store import TableStore

    store, day1, day2 = TableStore(spark, tmp_root), T - timedelta(days=3), T
    before = spark.createDataFrame([("a", "A", day1, 1.0, 2.0, "c", day1, "{}", "Snow", None), ("b", "B", day2, 1.0, 2.0, "c", day2, "{}", None, None),
                                    ("d", "D", day2, 1.0, 2.0, "c", day2, "{}", None, None)], schemas.FLIGHT_HITS)
    before.write.parquet(f"{tmp_root}/before")
    existing = spark.read.parquet(f"{tmp_root}/before")
    update = spark.createDataFrame([("b", None, day2, 1.0, 2.0, "c", T2, '{"weather":[{"main":"Rain"}]}', None, None)], schemas.FLIGHT_HITS)
    E.merge_hits(store, update, existing)
    E.merge_hits(store, update, existing)
    assert E.hits_table(store).stored_values() == {str(day2.date())}
    assert {r.icao24: (r.callsign, r.weather_kind) for r in E.read_hits(store, existing).collect()} == {
        "a": ("A", "Snow"), "b": ("B", "Rain"), "d": ("D", None)}
    scan = E._on_days(existing, [str(day2.date())])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in scan and "LessThan(ts" in scan
