"""Areas of neighbouring cells under the same weather."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.columns import label_text, ts_lit
from skyweave.operators.flatten import fresh_weather
from skyweave.operators.traffic import nearby_cells
from skyweave.sinks.store import TableStore


def join_areas(cells: DataFrame, links: DataFrame, store: TableStore) -> DataFrame:
    """`cells` with `area`, the first cell that links (`cell`, `near`) lead to, directly or not.

    In each round a cell takes the first area among its own and its neighbours', and then
    the area of the cell that this one is named after, so an area is settled after a number
    of rounds that grows with the logarithm of its length. Each round is stored.
    """
    current = store.replace("areas", cells.withColumn("area", F.col("cell")).withColumn("changed", F.lit(True)))
    while not current.filter("changed").isEmpty():
        around = links.join(current.select(F.col("cell").alias("near"), "area"), "near").groupBy("cell").agg(F.min("area").alias("offer"))
        closer = current.join(around, "cell", "left").select(*cells.columns, F.col("area").alias("before"), F.least("area", "offer").alias("area"))
        # The cell an area is named after may have found an earlier one in the round before.
        named = current.select(F.col("cell").alias("area"), F.col("area").alias("further"))
        current = store.replace("areas", closer.join(named, "area").select(
            *cells.columns, F.col("further").alias("area"), (F.col("further") != F.col("before")).alias("changed")))
    return current.drop("changed")


def weather_areas(latest: DataFrame, states: DataFrame, as_of: datetime, store: TableStore, reach: int = 5,
                  max_age: timedelta = timedelta(hours=1), lookback: timedelta = timedelta(minutes=20)) -> DataFrame:
    """Each area with its label, its number of cells and the recent aircraft in them.

    Cells with fresh weather and equal labels are linked if they are at most `reach` grid
    steps apart. A cell has a bounded number of others around it, so links grow with the cells.
    """
    labelled = fresh_weather(latest, as_of, max_age).select("cell", label_text("weather").alias("label")).where("label is not null")
    cells = store.replace("labelled_cells", labelled)
    other = cells.select(F.col("cell").alias("near"), F.col("label").alias("other"))
    links = nearby_cells(cells.select("cell"), reach).where("steps > 0").join(cells, "cell").join(other, "near").where("label = other")
    areas = join_areas(cells, store.replace("links", links.select("cell", "near")), store)
    seen = states.where(F.col("ts") >= ts_lit(as_of - lookback)).select("icao24", "cell")
    traffic = seen.join(areas.select("cell", "area"), "cell").groupBy("area").agg(F.count_distinct("icao24").alias("aircraft"))
    sizes = areas.groupBy("area", "label").agg(F.count(F.lit(1)).alias("cells"))
    return sizes.join(traffic, "area", "left").fillna(0, ["aircraft"])
