"""Spatial operators: cells for points, cell centres and polling boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_center, cell_of


def assign_cells(df: DataFrame, lat: str = "lat", lon: str = "lon", grid: HexGrid = DEFAULT_GRID,
                 out: str = "cell", keep_previous: bool = False) -> DataFrame:
    """Add the grid cell of each point.

    An invalid point gets NULL, or with ``keep_previous`` keeps the value already
    in ``out`` (how the city table treats unusable coordinates).
    """
    new = cell_of(lat, lon, grid)
    if keep_previous:
        new = F.coalesce(new, F.col(out))
    return df.withColumn(out, new)


def cell_centers(df: DataFrame, cell: str = "cell", grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``lat`` and ``lon`` of each cell's centre, where weather is sampled."""
    c = cell_center(cell, grid)
    return df.withColumn("_c", c).withColumn("lat", F.col("_c.lat")) \
        .withColumn("lon", F.col("_c.lon")).drop("_c")


def first_tiles(tiles: DataFrame, max_tiles: int = 6) -> DataFrame:
    """The first ``max_tiles`` polling boxes in list order.

    ``ord`` is unique, so this holds at most ``max_tiles`` rows: a proven bound
    that makes it safe to broadcast.
    """
    return tiles.filter((F.col("ord") >= 0) & (F.col("ord") < max_tiles))


def tile_index(boxes: DataFrame, index_deg: float = 1.0) -> DataFrame:
    """Each box once per ``index_deg`` x ``index_deg`` index square it touches.

    Edges are inclusive, so a box reaches the squares of both its bounds. With at
    most six boxes this has at most 6 x 181 x 361 rows, whatever the states.
    """
    return boxes.select(
        "bbox_id", "lamin", "lomin", "lamax", "lomax",
        F.explode(F.sequence(F.floor(F.col("lamin") / index_deg),
                             F.floor(F.col("lamax") / index_deg))).alias("_gy")
    ).select("*", F.explode(F.sequence(F.floor(F.col("lomin") / index_deg),
                                       F.floor(F.col("lomax") / index_deg))).alias("_gx"))


def assign_tiles(states: DataFrame, tiles: DataFrame, max_tiles: int = 6,
                 index_deg: float = 1.0) -> DataFrame:
    """One row per (state, box) with the position inside the box, edges included.

    A point on a shared edge gets a row for each box; a point in no box, or with a
    NULL, NaN or infinite coordinate, gets none. States find candidate boxes by an
    equi-join on the index square of their position against the broadcast box
    index (bounded size, see :func:`tile_index`), then keep exact containment; the
    states are never shuffled and no nested-loop join is planned.
    """
    index = F.broadcast(tile_index(first_tiles(tiles, max_tiles), index_deg))
    s = states.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "icao24", "ts", "lat", "lon", F.floor(F.col("lat") / index_deg).alias("_gy"),
        F.floor(F.col("lon") / index_deg).alias("_gx"))
    inside = (F.col("lat") >= F.col("lamin")) & (F.col("lat") <= F.col("lamax")) \
        & (F.col("lon") >= F.col("lomin")) & (F.col("lon") <= F.col("lomax"))
    return s.join(index, ["_gy", "_gx"], "inner").filter(inside) \
        .select("icao24", "ts", "lat", "lon", "bbox_id")
