"""The hexagonal grid: validity bounds, stored cells, and centre round trips."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyweave.functions.grid import cell_center, cell_of, valid_point
from skyweave.sources.readers import read_table


def test_validity_bounds(spark):
    rows = [(90.0, 0.0), (-90.0, 180.0), (0.0, -180.0), (90.01, 0.0), (float("nan"), 0.0),
            (0.0, float("inf")), (None, 1.0), (10.0, -180.0001)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(valid_point("lat", "lon")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_text_coordinates_are_coerced(spark):
    df = spark.createDataFrame([("1.5", "2"), ("x", "2")], "lat string, lon string")
    out = df.select(valid_point(F.col("lat").try_cast("double"), F.col("lon").try_cast("double")))
    assert [r[0] for r in out.collect()] == [True, False]


def test_stored_cells_agree_with_the_formula(spark, sf001):
    states = read_table(spark, sf001, "flight_states").filter(F.col("cell").isNotNull())
    mismatched = states.filter(cell_of("lat", "lon") != F.col("cell")).count()
    assert mismatched == 0


def test_invalid_points_get_no_cell(spark):
    df = spark.createDataFrame([(91.5, 0.0), (0.0, float("nan")), (None, None)], "lat double, lon double")
    assert [r[0] for r in df.select(cell_of("lat", "lon")).collect()] == [None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(20, 55), st.floats(-130, -60)), min_size=1, max_size=30))
def test_centre_maps_back_to_its_cell(spark, points):
    # Each step is materialised, so the next expression reads a plain column.
    cells = spark.createDataFrame(points, "lat double, lon double") \
        .withColumn("cell", cell_of("lat", "lon")).cache()
    centres = cells.select("cell", cell_center("cell").alias("c")) \
        .select("cell", F.col("c.lat").alias("clat"), F.col("c.lon").alias("clon")).cache()
    again = centres.withColumn("again", cell_of("clat", "clon"))
    assert again.filter(F.col("again") != F.col("cell")).count() == 0
    cells.unpersist()
    centres.unpersist()


def test_centre_is_near_the_point(spark):
    df = spark.createDataFrame([(40.7, -74.0), (34.05, -118.25)], "lat double, lon double")
    rows = df.withColumn("c", cell_center(cell_of("lat", "lon"))).collect()
    for r in rows:
        # Cells have a 3.729 km edge, so a point is at most that far from its centre.
        dy = (r["c"]["lat"] - r["lat"]) * 111.2
        dx = (r["c"]["lon"] - r["lon"]) * 111.2 * math.cos(math.radians(r["lat"]))
        assert math.hypot(dx, dy) < 3.8


def test_foreign_cell_ids_have_no_centre(spark):
    df = spark.createDataFrame([("862a10527ffffff",), ("5_1_2",)], "cell string")
    rows = df.select(cell_center("cell").alias("c")).collect()
    assert all(r["c"]["lat"] is None for r in rows)
