"""Equal-area hexagonal grid as native Spark expressions.

A point is projected with a cylindrical equal-area projection standardised at
``ref_lat_deg`` (x = R·k·λ, y = R·sin φ / k, k = cos φ0), then snapped to a
pointy-top hexagon lattice of edge ``edge_km`` using cube rounding. Cell ids read
``<resolution>_<q>_<r>`` with axial coordinates q and r. The expressions stay
inside whole-stage codegen, so assigning cells costs a few arithmetic ops per row
and needs no Python.

These cells are not H3 cells; any operator that only needs an opaque cell key
works equally with ids from another grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT3 = math.sqrt(3.0)


@dataclass(frozen=True)
class HexGrid:
    resolution: int = 6
    edge_km: float = 3.729
    radius_km: float = 6371.0088
    ref_lat_deg: float = 37.5

    @property
    def k(self) -> float:
        return math.cos(math.radians(self.ref_lat_deg))


DEFAULT_GRID = HexGrid()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both are finite, lat in [-90, 90] and lon in [-180, 180]; never NULL.

    ``between`` is false for NaN and infinity as well as out-of-range values.
    """
    lat, lon = _col(lat), _col(lon)
    ok = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.coalesce(ok, F.lit(False))


def cell_of(lat: Column | str, lon: Column | str, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Cell id of a point, NULL when the point is not a valid coordinate."""
    lat, lon = _col(lat), _col(lon)
    s = grid.edge_km
    x = F.lit(grid.radius_km * grid.k) * F.radians(lon)
    y = F.lit(grid.radius_km) * F.sin(F.radians(lat)) / F.lit(grid.k)
    qf = (x * F.lit(SQRT3) / 3.0 - y / 3.0) / s
    rf = (y * 2.0 / 3.0) / s
    sf = -qf - rf
    q = F.floor(qf + 0.5)
    r = F.floor(rf + 0.5)
    t = F.floor(sf + 0.5)
    dq = F.abs(q - qf)
    dr = F.abs(r - rf)
    dt = F.abs(t - sf)
    q_wins = (dq > dr) & (dq > dt)
    q_final = F.when(q_wins, -r - t).otherwise(q)
    r_final = F.when(q_wins, r).when(dr > dt, -q - t).otherwise(r)
    cell = F.concat(F.lit(f"{grid.resolution}_"), q_final.cast("string"), F.lit("_"),
                    r_final.cast("string"))
    return F.when(valid_point(lat, lon), cell)


def cell_axes(cell: Column | str, grid: HexGrid = DEFAULT_GRID) -> tuple[Column, Column]:
    """Axial (q, r) of a cell id of this grid's resolution, NULL otherwise."""
    cell = _col(cell)
    parts = F.split(cell, "_")
    ours = (F.size(parts) == 3) & (F.get(parts, 0) == F.lit(str(grid.resolution)))
    q = F.when(ours, F.get(parts, 1).try_cast("bigint"))
    r = F.when(ours, F.get(parts, 2).try_cast("bigint"))
    return q, r


def cell_center(cell: Column | str, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Centre of a cell as ``struct<lat double, lon double>``; NULL fields for foreign ids."""
    q, r = cell_axes(cell, grid)
    s = grid.edge_km
    x = F.lit(s * SQRT3) * (q + r / 2.0)
    y = F.lit(1.5 * s) * r
    lon = F.degrees(x / F.lit(grid.radius_km * grid.k))
    raw = y * F.lit(grid.k) / F.lit(grid.radius_km)
    # Clamp near the poles; greatest/least would turn a NULL into the bound.
    sin_lat = F.when(raw > 1.0, F.lit(1.0)).when(raw < -1.0, F.lit(-1.0)).otherwise(raw)
    lat = F.degrees(F.asin(sin_lat))
    return F.struct(lat.alias("lat"), lon.alias("lon"))
