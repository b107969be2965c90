"""Coarse grid tiles. Storing points sorted by tile enables data skipping on read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.operators.proximity.grid import CELL, Grid, located

# A tile is 2 ** 6 cells wide.
_TILE_BITS = 6

# A longer IN list would prune few files, so above this limit all tiles are scanned.
_MAX_LISTED_TILES = 1000


def with_tile(grid: Grid, points: DataFrame) -> DataFrame:
    """Add a ``tile`` id column, dropping points without valid coordinates."""
    return grid.place(located(points)).withColumn("tile", _tile_id()).drop(*CELL)


def filter_nearby_tiles(grid: Grid, tiled: DataFrame, probes: DataFrame) -> DataFrame:
    """Return a superset of the points in range of ``probes``, using predicate pushdown to skip distant tiles."""
    nearby_tiles = (
        grid.spread(located(probes))
        .select(_tile_id())
        .distinct()
        .take(_MAX_LISTED_TILES + 1)
    )
    if len(nearby_tiles) <= _MAX_LISTED_TILES:
        tiled = tiled.filter(
            f"tile IN ({', '.join(str(tile) for (tile,) in nearby_tiles) or 'NULL'})"
        )
    return tiled.drop("tile")


def _tile_id() -> Column:
    return F.expr(
        f"shiftleft(shiftright(cell_x, {_TILE_BITS}), 32) ^ shiftright(cell_y, {_TILE_BITS})"
    )
