"""Staleness, freshness, the refresh queue and the budget at their boundaries."""

from datetime import datetime, timedelta, timezone

from skyweave import schemas
from skyweave.operators import joins as J
from skyweave.operators.flatten import fresh_weather
from skyweave.plans import jobs as E
from skyweave.sinks.store import TableStore

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)


def latest(spark, rows):
    return spark.createDataFrame(rows, schemas.CELL_WEATHER)


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_OBS)


def test_cutoff_counts_as_fresh(spark):
    cut = AS_OF - timedelta(minutes=60)
    df = latest(spark, [("a", cut, "w"), ("b", cut - timedelta(seconds=1), "w"), ("c", None, None),
                        ("d", AS_OF + timedelta(hours=1), None)])
    assert sorted(r.cell for r in fresh_weather(df, AS_OF).collect()) == ["a", "d"]


def test_stale_active_cells(spark):
    active = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("a",)], "cell string")
    df = latest(spark, [("a", AS_OF - timedelta(minutes=45), "w"), ("b", AS_OF - timedelta(minutes=46), "w"),
                        ("c", None, None)])
    assert sorted(r.cell for r in J.stale_active_cells(active, df, AS_OF).collect()) == ["b", "c", "d"]


def test_sync_keeps_cell_when_newest_payload_is_bad(spark):
    start = latest(spark, [("a", AS_OF - timedelta(days=1), "old"), ("b", None, None)])
    # Observations made up for the test; the newest one for "a" has no payload.
    obs = raw(spark, [("a", 0.0, 0.0, None, None, AS_OF - timedelta(hours=2), '{"ok":1}'),
                      ("a", 0.0, 0.0, None, None, AS_OF - timedelta(hours=1), None),
                      ("b", 0.0, 0.0, None, None, None, '{"b":1}'),
                      ("zz", 0.0, 0.0, None, None, AS_OF, '{"z":1}')])
    got = {r.cell: (r.last_updated, r.weather) for r in E.sync_latest_weather(obs, start, AS_OF).collect()}
    assert got["a"][1] == "old"
    assert got["b"][1] == '{"b":1}' and got["b"][0] is not None
    assert "zz" not in got


def test_drain_stops_when_nothing_is_left(spark, tmp_root):
    start = latest(spark, [("6_1_1", None, None), ("6_2_2", None, None), ("6_3_3", None, None)])
    feed = raw(spark, [("6_1_1", 0.0, 0.0, None, None, AS_OF - timedelta(hours=1), '{"x":1}'),
                       ("6_2_2", 0.0, 0.0, None, None, AS_OF - timedelta(hours=3), '{"x":2}')])
    final, rounds = E.drain_stale_weather(start, feed, feed, AS_OF, TableStore(spark, tmp_root), batch=1)
    got = {r.cell: r.weather for r in final.collect()}
    assert got == {"6_1_1": '{"x":1}', "6_2_2": '{"x":2}', "6_3_3": None}
    assert rounds == 2


def test_tables_gain_missing_columns_once(spark, tmp_root):
    from skyweave.plans.refresh import ensure_columns

    store = TableStore(spark, tmp_root)
    store.replace("cities", spark.createDataFrame([(1, "A", "TX", "US", 30.0, -97.0)],
                                                  "city_id long, name string, state string, country string, "
                                                  "lat double, lon double"))
    assert ensure_columns(store, "cities", schemas.CITY_ROWS)
    assert store.read("cities").columns == schemas.column_names(schemas.CITY_ROWS)
    assert not ensure_columns(store, "cities", schemas.CITY_ROWS)


def test_full_refresh_rerun_changes_nothing(spark, tmp_root, sf001):
    from skyweave.plans import queries as Q
    from skyweave.plans.refresh import FlowInputs, full_refresh
    from skyweave.sources.readers import read_table

    def t(name):
        return read_table(spark, sf001, name)

    inputs = FlowInputs(city_docs=t("city_docs"), cities=t("city_rows"), latest=t("cell_weather"),
                        raw_weather=t("weather_obs"), weather_feed=t("weather_obs"),
                        snapshots=t("state_snapshots"), keyed_snapshots=t("keyed_snapshots"),
                        hits=t("flight_hits"))
    first = sorted(tuple(r) for r in full_refresh(spark, inputs, tmp_root, Q.AS_OF).collect())
    again = sorted(tuple(r) for r in full_refresh(spark, inputs, tmp_root, Q.AS_OF).collect())
    assert first == again
    assert dict((r[1], r[2]) for r in first)["hits"] > 0


def test_full_refresh_resumes_after_a_stop(spark, tmp_root, sf001, monkeypatch):
    from skyweave.plans import jobs
    from skyweave.plans import queries as Q
    from skyweave.plans.refresh import FlowInputs, full_refresh
    from skyweave.sources.readers import read_table

    def t(name):
        return read_table(spark, sf001, name)

    inputs = FlowInputs(city_docs=t("city_docs"), cities=t("city_rows"), latest=t("cell_weather"),
                        raw_weather=t("weather_obs"), weather_feed=t("weather_obs"),
                        snapshots=t("state_snapshots"), keyed_snapshots=t("keyed_snapshots"),
                        hits=t("flight_hits"))
    whole = sorted(tuple(r) for r in full_refresh(spark, inputs, f"{tmp_root}/whole", Q.AS_OF).collect())

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    real = jobs.load_recent_states
    monkeypatch.setattr(jobs, "load_recent_states", stop)
    try:
        full_refresh(spark, inputs, f"{tmp_root}/resumed", Q.AS_OF)
    except RuntimeError:
        pass
    monkeypatch.setattr(jobs, "load_recent_states", real)
    resumed = sorted(tuple(r) for r in full_refresh(spark, inputs, f"{tmp_root}/resumed", Q.AS_OF).collect())
    assert resumed == whole
