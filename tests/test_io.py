"""Sources and sinks: JSON arrays, landed responses, exports, partitioned writes, the store."""

import gzip
import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyweave import schemas
from skyweave import sources as S
from skyweave.plans import jobs as E
from skyweave.sinks import exports as X
from skyweave.sinks import writers as W
from skyweave.sinks.store import TableStore

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def test_json_array_plain_and_gzip(spark, tmp_root):
    write(f"{tmp_root}/in/a.json", '[{"id": 1, "name": "x"}, 7, {"id": 2, "extra": true}]')
    write(f"{tmp_root}/in/b.json.gz", '[null, "s", {"id": 3, "coord": {"lat": 1.5, "lon": 2}}, [{"id": 9}]]',
          compress=True)
    got = S.read_json_array(spark, f"{tmp_root}/in", schemas.CITY_DOCS).collect()
    assert sorted(r.id for r in got) == [1, 2, 3]
    three = [r for r in got if r.id == 3][0]
    assert (three.coord.lat, three.coord.lon, three.name) == (1.5, 2.0, None)


def test_json_array_elements_are_read_one_by_one(spark, tmp_root):
    # Made up for the test: repeated keys, and marks inside texts.
    names = ["a, b", 'x"]}, {"id": 9', "back\\slash\\", "line\nbreak", "é"] * 40
    elements = [json.dumps({"id": k, "name": name, "coord": {"lat": k, "lon": 0.5}}) for k, name in enumerate(names)]
    text = "\n [ " + " ,\n".join(['{"id":1,"name":"a","name":"b"}', "[1, [2, 3]]", *elements, '"last, one"']) + "\n]\n"
    write(f"{tmp_root}/in/a.json", text)
    write(f"{tmp_root}/in/b.json", " [ ] ")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = S.read_json_array(spark, f"{tmp_root}/in", schemas.CITY_DOCS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.id, r.name) for r in got) == sorted([(1, "b"), *enumerate(names)])


# Files that are not one top-level array, made up for the test.
@pytest.mark.parametrize("text", ['{"id": 1}', '[{"id": 1}] trailing', "[{", '[{"id": 1}', "[1, 2], 3", "[1] [2]", '[{"id": 1,}]', "7"])
def test_json_array_rejects_other_top_levels(spark, tmp_root, text):
    write(f"{tmp_root}/bad/a.json", text)
    with pytest.raises(Exception):
        S.read_json_array(spark, f"{tmp_root}/bad", schemas.CITY_DOCS).collect()


def test_failed_ingest_keeps_previous_collection(spark, tmp_root):
    store = TableStore(spark, f"{tmp_root}/store")
    write(f"{tmp_root}/ok/a.json", '[{"id": 1}, {"id": 2, "_id": 5}]')
    docs, n = E.ingest_city_list(spark, [f"{tmp_root}/ok"], store)
    assert n == 2 and sorted((r.id, r._id) for r in docs.collect()) == [(1, 1), (2, 5)]
    # Made up for the test: a file holding an object, not an array.
    write(f"{tmp_root}/bad/a.json", '{"id": 3}')
    with pytest.raises(Exception):
        E.ingest_city_list(spark, [f"{tmp_root}/bad"], store)
    assert sorted(r.id for r in store.read("city_docs").collect()) == [1, 2]


def test_snapshot_lines_keep_element_text(spark, tmp_root):
    write(f"{tmp_root}/snaps/a.json",
          '{"bbox_id": "W1", "fetched_at": "2025-10-03T20:02:21.370Z", "time": 1759521738, '
          '"states": [["abc123", "TEST01 ", "Nowhere", 1759521700, 1759521701, -118.9784, 34.9973, '
          '10668, false, 250.5, 115.25, 0, null, 10995.5]]}\n{"bbox_id": "W2", "states": null}\n')
    got = S.read_snapshots(spark, f"{tmp_root}/snaps").orderBy("bbox_id").collect()
    assert got[0].states[0][5:9] == ["-118.9784", "34.9973", "10668", "false"]
    assert got[0].states[0][12] is None and got[1].states is None and got[1].time is None


def test_landing_skips_failed_responses_and_other_boxes(spark, tmp_root):
    tiles = spark.createDataFrame([(0, "W1", 32.0, -125.0, 42.0, -114.0), (7, "E2", 42.0, -103.0, 49.5, -90.0)],
                                  schemas.TILE_BOXES)
    # Responses made up for the test; "<html>oops" stands for a failed request.
    responses = spark.createDataFrame(
        [("W1", AS_OF, '{"time": 1, "states": [["a"], ["b"]]}'), ("W1", AS_OF, "<html>oops"),
         ("E2", AS_OF, '{"time": 2, "states": []}'), ("W1", AS_OF, '{"time": 3, "states": null}')],
        "bbox_id string, fetched_at timestamp, body string")
    stored, counts = E.land_state_snapshots(responses, tiles, TableStore(spark, tmp_root))
    assert sorted(r.time for r in stored.collect()) == [1, 3]
    assert sorted(r.aircraft for r in counts.collect()) == [0, 2]


def test_landing_keeps_numbers_as_written(spark, tmp_root):
    tiles = spark.createDataFrame([(0, "W1", 32.0, -125.0, 42.0, -114.0)], schemas.TILE_BOXES)
    # A response made up for the test, with line breaks between its values.
    body = '{"time": 5,\n "states": [["a}", "b \\"c\\"", 35.10, 0.00001234, 1e5, true, null]]}\r\n'
    fetched = AS_OF + timedelta(microseconds=123456)
    stored, _ = E.land_state_snapshots(spark.createDataFrame([("W1", fetched, body)], "bbox_id string, fetched_at timestamp, body string"),
                                       tiles, TableStore(spark, tmp_root))
    row = stored.first()
    assert (row.bbox_id, row.fetched_at.microsecond, row.time) == ("W1", 123456, 5)
    assert row.states == [["a}", 'b "c"', "35.10", "0.00001234", "1e5", "true", None]]


def test_recent_hits_go_to_each_rows_hour(spark, tmp_root):
    t1, t2 = AS_OF - timedelta(minutes=10), AS_OF + timedelta(minutes=10)
    hits = spark.createDataFrame([("a", None, t1, 0.0, 0.0, "c", t1, "{}", None, None),
                                  ("b", None, t2, 0.0, 0.0, "c", t2, "{}", None, None)], schemas.FLIGHT_HITS)
    out = X.export_recent_hits(hits, f"{tmp_root}/hits", AS_OF)
    assert sorted((str(r.date), r.hour) for r in out.collect()) == [("2026-02-09", 23), ("2026-02-10", 0)]
    folders = sorted(d for d in os.listdir(f"{tmp_root}/hits") if not d.startswith(("_", ".")))
    assert folders == ["date=2026-02-09", "date=2026-02-10"]


def test_nothing_written_for_no_recent_hits(spark, tmp_root):
    hits = spark.createDataFrame([], schemas.FLIGHT_HITS)
    assert X.export_recent_hits(hits, f"{tmp_root}/none", AS_OF).count() == 0
    assert not os.path.exists(f"{tmp_root}/none")


def test_partitioned_write_replaces_only_present_partitions(spark, tmp_root):
    df = spark.createDataFrame([("1", "a", "00"), ("2", "a", "01"), ("3", "b", "00")], "v string, dt string, hour string")
    W.write_partitioned(df, tmp_root, ["dt", "hour"])
    W.write_partitioned(spark.createDataFrame([("9", "a", "01")], "v string, dt string, hour string"), tmp_root,
                        ["dt", "hour"])
    back = spark.read.schema("v string, dt string, hour string").parquet(tmp_root)
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a", "00"), ("3", "b", "00"), ("9", "a", "01")]


def test_latest_export_is_the_greatest_run_id(spark, tmp_root):
    for run, n in [("20260210_000000", 3), ("20260101_000000", 1), ("20260209_120000", 2)]:
        W.write_parquet(spark.range(n).select(F.col("id").cast("string").alias("cell")),
                        f"{tmp_root}/weather_latest/run_id={run}")
    assert S.read_latest_export(spark, tmp_root, "weather_latest").count() == 3
    with pytest.raises(FileNotFoundError):
        S.read_latest_export(spark, tmp_root, "hits")
    with pytest.raises(FileNotFoundError):
        S.read_latest_export(spark, f"{tmp_root}/empty", "weather_latest")


def test_export_rerun_replaces_only_its_run(spark, tmp_root):
    latest = spark.createDataFrame([("a", AS_OF, "{}")], schemas.CELL_WEATHER)
    X.export_curated(latest, tmp_root, AS_OF - timedelta(days=1))
    summary = X.export_curated(latest, tmp_root, AS_OF).collect()
    X.export_curated(latest.unionByName(latest), tmp_root, AS_OF)
    assert [(r.table_name, r.run_id, r.rows) for r in summary] == [("weather_latest", "20260210_000000", 1)]
    assert sorted(os.listdir(f"{tmp_root}/weather_latest")) == ["run_id=20260209_000000", "run_id=20260210_000000"]
    assert S.read_latest_export(spark, tmp_root, "weather_latest").count() == 2


def test_store_versions_and_appends(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    store.replace("t", spark.range(3))
    first = store.current("t")
    store.append("t", spark.range(2))
    assert store.read("t").count() == 5
    store.replace("t", store.read("t").filter("id > 0"))
    assert store.current("t") != first and store.read("t").count() == 3
    assert store.read("missing", schemas.CELL_WEATHER).count() == 0


def test_store_removes_only_versions_it_wrote_itself(spark, tmp_root):
    earlier = TableStore(spark, tmp_root)
    earlier.replace("t", spark.range(1))
    store = TableStore(spark, tmp_root)
    for size in range(2, 6):
        assert store.replace("t", spark.range(size)).count() == size
    assert sorted(os.listdir(f"{tmp_root}/t")) == ["v=00000001", "v=00000004", "v=00000005"]


def test_tiles_edges_and_outside_points(spark):
    from skyweave.operators.geo import assign_tiles

    tiles = spark.createDataFrame([(0, "W1", 32.0, -125.0, 42.0, -114.0), (2, "SW", 24.0, -117.0, 32.0, -106.0),
                                   (9, "E3", 32.0, -90.0, 42.0, -80.0)], schemas.TILE_BOXES)
    states = spark.createDataFrame([("a", AS_OF, 32.0, -115.0), ("b", AS_OF, 40.7, -74.0),
                                    ("c", AS_OF, float("nan"), -115.0), ("d", AS_OF, 35.0, -90.0),
                                    ("e", AS_OF, None, -115.0), ("f", AS_OF, 42.0, -114.0)],
                                   "icao24 string, ts timestamp, lat double, lon double")
    got = sorted((r.icao24, r.bbox_id) for r in assign_tiles(states, tiles).collect())
    assert got == [("a", "SW"), ("a", "W1"), ("f", "W1")]
