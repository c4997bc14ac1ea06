"""Streaming jobs: arrival order, restarts and late rows give the batch result."""

from datetime import datetime, timedelta, timezone

from skyweave import schemas
from skyweave.plans import jobs as E
from skyweave.streaming import jobs as S

AS_OF = datetime(2026, 2, 10, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_states_ingest_survives_restart(spark, tmp_root, sf001):
    snaps = spark.read.schema(schemas.STATE_SNAPSHOTS).parquet(f"{sf001}/state_snapshots.parquet")
    ordered = snaps.orderBy("fetched_at").collect()
    half = len(ordered) // 2
    src = f"{tmp_root}/in"
    for i, chunk in enumerate([ordered[half:], ordered[:half]]):   # the later half arrives first
        for j in range(0, len(chunk), max(1, len(chunk) // 3)):
            spark.createDataFrame(chunk[j:j + max(1, len(chunk) // 3)], schemas.STATE_SNAPSHOTS) \
                .write.mode("overwrite").parquet(f"{src}/part-{i}-{j:05d}")
        stream = S.table_stream(spark, f"{src}/*", schemas.STATE_SNAPSHOTS, max_files_per_trigger=1)
        got = S.stream_states_ingest(spark, stream, f"{tmp_root}/job")
    expected = E.recent_state_rows(snaps, AS_OF, timedelta(days=3650))
    assert rows(got) == rows(expected)
    # A rerun with nothing new changes nothing.
    again = S.stream_states_ingest(spark, S.table_stream(spark, f"{src}/*", schemas.STATE_SNAPSHOTS),
                                   f"{tmp_root}/job")
    assert rows(again) == rows(expected)


def test_latest_weather_stream_equals_sync(spark, tmp_root, sf001):
    raw = spark.read.schema(schemas.WEATHER_OBS).parquet(f"{sf001}/weather_obs.parquet")
    start = spark.read.schema(schemas.CELL_WEATHER).parquet(f"{sf001}/cell_weather.parquet")
    src = f"{tmp_root}/in"
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.mode("overwrite").parquet(f"{src}/p{i}")
    stream = S.table_stream(spark, f"{src}/*", schemas.WEATHER_OBS, max_files_per_trigger=1)
    got = S.stream_latest_weather(spark, stream, start, f"{tmp_root}/job", AS_OF)
    assert rows(got) == rows(E.sync_latest_weather(raw, start, AS_OF))


def test_late_nearer_observation_replaces_match(spark, tmp_root):
    t = datetime(2026, 2, 9, 23, 0, tzinfo=timezone.utc)
    st_dir, ob_dir = f"{tmp_root}/states", f"{tmp_root}/obs"
    spark.createDataFrame([(t, "ab", None, 1.0, 2.0, "c", None, None, None, None, None, None)],
                          schemas.FLIGHT_STATES).write.parquet(f"{st_dir}/1")
    spark.createDataFrame([("c", t - timedelta(minutes=10), "far")], schemas.CELL_HISTORY).write.parquet(f"{ob_dir}/1")

    def run():
        return S.stream_hourly_hits(
            spark, S.table_stream(spark, f"{st_dir}/*", schemas.FLIGHT_STATES),
            S.table_stream(spark, f"{ob_dir}/*", schemas.CELL_HISTORY), f"{tmp_root}/job")

    assert [r.weather for r in run().collect()] == ["far"]
    spark.createDataFrame([("c", t + timedelta(minutes=2), "near")], schemas.CELL_HISTORY).write.parquet(f"{ob_dir}/2")
    assert [r.weather for r in run().collect()] == ["near"]
    # A state arriving late still finds what came before it.
    spark.createDataFrame([(t + timedelta(minutes=10), "cd", None, 1.0, 2.0, "c", None, None, None, None, None, None)],
                          schemas.FLIGHT_STATES).write.parquet(f"{st_dir}/2")
    assert sorted((r.icao24, r.weather) for r in run().collect()) == [("ab", "near"), ("cd", "near")]


def test_hourly_hits_stream_in_pieces_equals_whole_tables(spark, tmp_root, sf001):
    from oracle import diff
    from skyweave.plans import queries as Q

    states = spark.read.schema(schemas.FLIGHT_STATES).parquet(f"{sf001}/flight_states.parquet")
    history = spark.read.schema(schemas.CELL_HISTORY).parquet(f"{sf001}/cell_history.parquet")
    for name, df in (("states", states), ("history", history)):
        for i, part in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=11)):
            part.write.mode("overwrite").parquet(f"{tmp_root}/{name}/p{i}")
    got = S.stream_hourly_hits(
        spark, S.table_stream(spark, f"{tmp_root}/states/*", schemas.FLIGHT_STATES, max_files_per_trigger=1),
        S.table_stream(spark, f"{tmp_root}/history/*", schemas.CELL_HISTORY, max_files_per_trigger=1),
        f"{tmp_root}/job")
    assert diff(got, sf001, Q.STREAM_HOURLY_HITS_SQL) is None
