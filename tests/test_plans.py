"""Physical plans: pushed filters, no Cartesian products, no Python in the hot path."""

import pytest

from skyweave.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recent_weather_exposure", "nearest_asof_join", "snapshot_join",
                                  "build_snapshot_hits_from_vectors", "assign_tiles", "weather_mix",
                                   "upsert_payloads"])
def test_no_cartesian_or_python(spark, sf001, name):
    text = plan(getattr(Q, name)(spark, sf001))
    for bad in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text


def test_scan_pushes_filter_and_prunes_columns(spark, sf001):
    text = plan(Q.scan_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in text
    assert "ReadSchema: struct<ts:timestamp,icao24:string,cell:string>" in text


def test_asof_sorts_only_cells_and_times(spark, sf001):
    text = plan(Q.nearest_asof_join(spark, sf001))
    windows = [line for line in text.splitlines() if " Window " in line]
    assert len(windows) == 2
    assert not any(column in line for line in windows for column in ("icao24", "weather"))


def test_tiles_join_is_a_broadcast_equi_join(spark, sf001):
    text = plan(Q.assign_tiles(spark, sf001))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


def test_hits_merge_is_one_aggregation(spark, sf001):
    from skyweave.operators.merge import upsert_hits
    from skyweave.sources.readers import read_table

    hits = read_table(spark, sf001, "flight_hits")
    text = plan(upsert_hits(hits.where("ts < '2026-02-09'"), hits.where("ts >= '2026-02-08'")))
    assert "Join" not in text and text.count("Exchange hashpartitioning") == 1 and text.count("Scan parquet") == 2


def test_feed_is_restricted_before_newest_rows_are_found(spark, sf001):
    text = plan(Q.observe_cells(spark, sf001))
    assert 0 <= text.index("SortAggregate(key=[cell") < text.index("LeftSemi")


def test_newest_rows_are_found_without_sorting_payloads(spark, sf001):
    for query in (Q.latest_per_key, Q.latest_snapshots):
        text = plan(query(spark, sf001))
        assert "SortAggregate" not in text and "LeftSemi" in text
