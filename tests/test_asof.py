"""Nearest-time as-of join against a brute-force matcher."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from skyweave.operators.joins import nearest_asof_join

T0 = datetime(2026, 2, 9, 22, 0, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def brute_force(states, obs, tol_min=15.0):
    """For each state: nearest same-cell obs within tolerance, earlier on equal distance,
    greatest payload among equal times."""
    out = []
    for icao, ts, cell in states:
        cands = [(abs((w_ts - ts).total_seconds()), w_ts, w) for c, w_ts, w in obs
                 if c == cell and abs((w_ts - ts).total_seconds()) <= tol_min * 60]
        if not cands:
            continue
        best_d = min(d for d, _, _ in cands)
        best_t = min(t for d, t, _ in cands if d == best_d)
        best_w = max(w for d, t, w in cands if d == best_d and t == best_t)
        out.append((icao, ts, cell, best_t, best_w))
    return sorted(out)


def run(spark, states, obs, bucket=timedelta(minutes=30)):
    left = spark.createDataFrame(states, "icao24 string, ts timestamp, cell string")
    right = spark.createDataFrame(obs, "cell string, fetched_at timestamp, weather string")
    got = nearest_asof_join(left, right, bucket=bucket).collect()
    return sorted((r.icao24, r.ts.replace(tzinfo=timezone.utc), r.cell,
                   r.weather_ts.replace(tzinfo=timezone.utc), r.weather) for r in got)


def test_fixture_with_ties(spark):
    obs = [("c", at(5), "a"), ("c", at(5), "b"), ("c", at(15), "c"), ("c", at(15), "d"),
           ("c", at(20), "e"), ("c", at(20), "f")]
    states = [(f"s{m}", at(m), "c") for m in (10, 14, 20, 35, 36)]
    got = {r[0]: r[4] for r in run(spark, states, obs)}
    assert got["s10"] == "b"          # equal distance: the earlier time
    assert got["s14"] in {"c", "d"}   # nearest is 15; either row of that time
    assert got["s20"] in {"e", "f"}
    assert got["s35"] in {"e", "f"}   # exactly 15 minutes away is inside
    assert "s36" not in got


def test_other_cells_do_not_match(spark):
    got = run(spark, [("s", at(10), "c1")], [("c2", at(10), "w")])
    assert got == []


def test_repeated_states_are_kept(spark):
    got = run(spark, [("s", at(10), "c"), ("s", at(10), "c")], [("c", at(12), "w")])
    assert len(got) == 2


minute = st.integers(min_value=0, max_value=240).map(lambda m: at(m / 2))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), minute, st.sampled_from(["c1", "c2"])),
                min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["c1", "c2"]), minute, st.sampled_from(["x", "y", "z"])),
                min_size=0, max_size=25),
       st.sampled_from([timedelta(minutes=7), timedelta(minutes=30), timedelta(hours=6)]))
def test_matches_brute_force(spark, states, obs, bucket):
    assert run(spark, states, obs, bucket) == brute_force(states, obs)


def test_one_hot_cell(spark):
    # Every row in a single cell, spread over many buckets.
    states = [(f"s{i}", at(i * 1.3), "hub") for i in range(120)]
    obs = [("hub", at(i * 4.1), f"w{i % 3}") for i in range(45)]
    assert run(spark, states, obs, timedelta(minutes=20)) == brute_force(states, obs)


def test_many_states_and_observations_in_one_bucket(spark):
    states = [(f"s{i}", at(i * 0.05), "hub") for i in range(300)] + [("x", at(3), "cold")]
    obs = [("hub", at(i * 0.7), f"w{i % 4}") for i in range(30)] + [("cold", at(2), "c")]
    left = spark.createDataFrame(states, "icao24 string, ts timestamp, cell string")
    right = spark.createDataFrame(obs, "cell string, fetched_at timestamp, weather string")
    got = nearest_asof_join(left, right, bucket=timedelta(minutes=30)).collect()
    got = sorted((r.icao24, r.ts.replace(tzinfo=timezone.utc), r.cell,
                  r.weather_ts.replace(tzinfo=timezone.utc), r.weather) for r in got)
    assert got == brute_force(states, obs)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), minute, st.sampled_from(["c1", "c2"])),
                min_size=1, max_size=40),
       st.lists(st.tuples(st.sampled_from(["c1", "c2"]), minute, st.sampled_from(["x", "y"])),
                min_size=0, max_size=20))
def test_narrow_buckets_match_brute_force(spark, states, obs):
    left = spark.createDataFrame(states, "icao24 string, ts timestamp, cell string")
    right = spark.createDataFrame(obs, "cell string, fetched_at timestamp, weather string")
    got = nearest_asof_join(left, right, bucket=timedelta(minutes=20)).collect()
    got = sorted((r.icao24, r.ts.replace(tzinfo=timezone.utc), r.cell,
                  r.weather_ts.replace(tzinfo=timezone.utc), r.weather) for r in got)
    assert got == brute_force(states, obs)


def test_many_states_at_one_cell_and_instant(spark):
    states = [(f"s{i % 400}", at(10), "hub") for i in range(2000)] + [("x", at(31), "hub")]
    obs = [("hub", at(3), "a"), ("hub", at(17), "b"), ("hub", at(17), "c"), ("hub", at(17), "c")]
    assert run(spark, states, obs) == brute_force(states, obs)


def test_one_row_per_state_and_cell(spark):
    left = spark.createDataFrame([("s", at(1), "c", "A"), ("s", at(1), "c", "B"), ("s", at(1), "d", None), ("s", at(2), "c", None)],
                                 "icao24 string, ts timestamp, cell string, callsign string")
    right = spark.createDataFrame([("c", at(0), "w"), ("d", at(0), "v")], "cell string, fetched_at timestamp, weather string")
    got = nearest_asof_join(left, right, dedupe_on=["icao24", "ts"]).collect()
    assert sorted(((r.ts.minute, r.cell, r.callsign, r.weather) for r in got), key=str) == [(1, "c", "B", "w"), (1, "d", None, "v"), (2, "c", None, "w")]
