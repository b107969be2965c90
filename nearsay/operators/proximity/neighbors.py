"""Radius queries against anchors: pair joins, semi joins, neighbor counts and nearest-neighbor search.

The radius is inclusive. Rows with the same id are not neighbors unless ``exclude_self`` is False,
but different ids at the same position are. Points with a null, NaN or infinite coordinate never match.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.geometry import CONTACT_RADIUS, position, squared_distance
from nearsay.operators.frames import union_by_name
from nearsay.operators.joins import lookup_join
from nearsay.operators.proximity.blocks import Blocks
from nearsay.operators.proximity.grid import CELL, POINT, Grid, located
from nearsay.operators.proximity.ranges import count_ids_in_range, rows_in_range
from nearsay.operators.proximity.regions import CrowdMap, Region
from nearsay.scratch import materialize
from nearsay.settings import SHUFFLE_PARTITIONS

_HAS_OTHER_ID = "min_id != id OR max_id != id"


def proximity_pairs(
    people: DataFrame,
    anchors: DataFrame,
    radius: float = CONTACT_RADIUS,
    exclude_self: bool = True,
) -> DataFrame:
    """Join each person to every anchor within ``radius``. Anchor columns are prefixed with ``anchor_``.

    Pairs are directed, and duplicate input rows produce duplicate pairs.
    """
    return union_by_name(
        grid.pairs(*sides, exclude_self)
        for grid, *sides in _split_into_regions(people, anchors, radius)
    )


def proximity_semi_join(
    people: DataFrame,
    anchors: DataFrame,
    radius: float = CONTACT_RADIUS,
    exclude_self: bool = True,
) -> DataFrame:
    """Return the rows of ``people`` within ``radius`` of any anchor. Multiple matches do not duplicate a row."""
    region_dfs = []
    for region in _split_into_regions(people, anchors.select(POINT), radius):
        if region.grid.crowded:
            matched_points = _rows_in_range(
                region._replace(probes=region.probes.select(POINT)), exclude_self
            ).distinct()
            region_dfs.append(
                lookup_join(
                    region.probes, materialize(matched_points), POINT, "left_semi"
                )
            )
        else:
            region_dfs.append(_rows_in_range(region, exclude_self))
    return union_by_name(region_dfs).select(*people.columns)


def ids_near_anchors(
    people: DataFrame,
    anchors: DataFrame,
    radius: float = CONTACT_RADIUS,
    exclude_self: bool = True,
) -> DataFrame:
    """Return the distinct ``id`` values of people within ``radius`` of any anchor."""
    regions = _split_into_regions(people.select(POINT), anchors.select(POINT), radius)
    return (
        union_by_name(_rows_in_range(region, exclude_self) for region in regions)
        .select("id")
        .distinct()
    )


def neighbor_counts(
    people: DataFrame,
    anchors: DataFrame,
    radius: float = CONTACT_RADIUS,
    exclude_self: bool = True,
) -> DataFrame:
    """Count the pairs per ``anchor_id`` as ``n_neighbors``. Anchors with no neighbors are omitted."""
    return neighbor_counts_by_radius(people, anchors, [radius], exclude_self).drop(
        "radius"
    )


def neighbor_counts_by_radius(
    people: DataFrame,
    anchors: DataFrame,
    radii: Sequence[float],
    exclude_self: bool = True,
) -> DataFrame:
    """Compute :func:`neighbor_counts` per ``radius``, using a single join at the largest radius."""
    if min(radii) < 0:
        raise ValueError(f"a radius must not be negative, got {radii}")
    regions = _split_into_regions(
        anchors.select(POINT), people.select(POINT), max(radii)
    )
    return (
        union_by_name(
            rows_in_range(region, radii, exclude_self=exclude_self)
            for region in regions
        )
        .groupBy(F.col("id").alias("anchor_id"), "radius")
        .agg(F.expr("sum(n) AS n_neighbors"))
        .filter("n_neighbors > 0")
    )


def approx_neighbor_counts(
    people: DataFrame, anchors: DataFrame, radius: float, tolerance: float = 0.05
) -> DataFrame:
    """Estimate ``n_neighbors`` for every anchor with valid coordinates.

    The estimate lies between the exact counts at ``radius * (1 - tolerance)`` and ``radius * (1 + tolerance)``.
    People are snapped to the nearest lattice node and counted per node, so the work per anchor
    depends only on the tolerance, not on how many people are in range.
    """
    if radius <= 0 or tolerance <= 0:
        raise ValueError("radius and tolerance must be positive")
    # Snapping moves a point by at most half a diagonal. A power-of-two spacing keeps the division exact.
    spacing = 2.0 ** math.floor(math.log2(radius * tolerance * math.sqrt(2)))
    snapped = located(people).selectExpr(
        "id AS anchor_id",
        *(f"rint({axis} / {spacing!r}D) * {spacing!r}D AS {axis}" for axis in "xy"),
    )
    grid = Grid(radius)
    distinct_anchors = (
        anchors.repartition(SHUFFLE_PARTITIONS.of(anchors), *POINT)
        .groupBy(POINT)
        .count()
    )
    replicated_anchors = grid.spread_anchors(distinct_anchors)
    pair_count = F.when(
        grid.is_near(exclude_self=False), F.expr("anchor_count * count")
    ).otherwise(0)

    all_pairs = lookup_join(
        replicated_anchors,
        grid.place(materialize(snapped.groupBy("x", "y").count())),
        CELL,
    )
    node_counts_by_id = materialize(snapped.groupBy("anchor_id", "x", "y").count())
    self_pairs = lookup_join(
        replicated_anchors, grid.place(node_counts_by_id), [*CELL, "anchor_id"], "left"
    )
    return (
        all_pairs.select("anchor_id", pair_count.alias("n"))
        .filter("n > 0")
        .unionByName(self_pairs.select("anchor_id", (-pair_count).alias("n")))
        .groupBy("anchor_id")
        .agg(F.sum("n").alias("n_neighbors"))
    )


def nearest_anchor(
    people: DataFrame, anchors: DataFrame, radius: float = CONTACT_RADIUS
) -> DataFrame:
    """Return the nearest ``anchor_id``, its ``distance`` and ``n_anchors`` for each ``id`` with anchors in range.

    Rows with the same id are aggregated together. Ties are broken by the smallest anchor id.
    """
    regions = _split_into_regions(
        people.select(POINT), anchors.select(POINT), radius, whole_ids=True
    )
    summary = union_by_name(
        (_nearest_by_block if region.grid.crowded else _nearest_by_pair)(region)
        for region in regions
    )
    return summary.selectExpr(
        "id", "closest.anchor_id", "sqrt(closest.squared) AS distance", "n AS n_anchors"
    )


def anchor_coverage(
    people: DataFrame, anchors: DataFrame, radius: float = CONTACT_RADIUS
) -> DataFrame:
    """Count distinct ids in range per ``anchor_id``: in total (``n_people``) and non-anchors (``n_not_connected``)."""
    anchor_ids = materialize(anchors.selectExpr("id", "true AS listed").distinct())
    counts = []
    for region in _split_into_regions(
        anchors.select(POINT), people.select(POINT), radius, whole_ids=True
    ):
        flagged = lookup_join(region.points, anchor_ids, ["id"], "left").withColumn(
            "connected", F.isnotnull("listed")
        )
        counts.append(
            count_ids_in_range(region._replace(points=flagged), by=["connected"])
        )
    return (
        union_by_name(counts)
        .groupBy(F.col("id").alias("anchor_id"))
        .agg(
            F.expr("sum(n) AS n_people"),
            F.expr("sum(if(connected, 0, n)) AS n_not_connected"),
        )
    )


def _split_into_regions(
    probes: DataFrame, points: DataFrame, radius: float, whole_ids: bool = False
) -> list[Region]:
    return CrowdMap(radius, probes, points).regions(probes, points, whole_ids)


def _rows_in_range(region: Region, exclude_self: bool) -> DataFrame:
    """Return the rows in range of an anchor: once each in sparse regions, possibly duplicated in dense ones."""
    grid, people, anchors = region
    if grid.crowded:
        match_cost = F.when(F.expr(_HAS_OTHER_ID), 0) if exclude_self else F.lit(0)
        return Blocks(grid, anchors).least(people, F.lit(0), match_cost).drop("cost")
    replicated_anchors = grid.spread_anchors(anchors).withColumnsRenamed(
        {name: f"anchor_{name}" for name in CELL}
    )
    join_condition = F.expr(
        "cell_x = anchor_cell_x AND cell_y = anchor_cell_y"
    ) & grid.is_near(exclude_self)
    return (
        grid.place(located(people))
        .join(replicated_anchors, join_condition, "left_semi")
        .drop(*CELL)
    )


def _nearest_by_pair(region: Region) -> DataFrame:
    return (
        region.grid.pairs(region.probes, region.points)
        .groupBy("id", "anchor_id")
        .agg(
            F.min(squared_distance(*position(), *position("anchor_"))).alias("squared")
        )
        .groupBy("id")
        .agg(
            F.expr("min(struct(squared, anchor_id)) AS closest"),
            F.expr("count(*) AS n"),
        )
    )


def _nearest_by_block(region: Region) -> DataFrame:
    # Only the two smallest ids at a position are candidates. The second is needed if the first is a self-match.
    candidates = (
        located(region.points)
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY x, y ORDER BY id) AS place")
        .filter("place <= 2")
    )
    lower_bound = F.expr("struct(nearest AS squared, min_id AS anchor_id)")
    upper_bound = F.expr(
        "struct(farthest AS squared, if(min_id != id, min_id, max_id) AS anchor_id)"
    )
    costs = Blocks(region.grid, candidates).least(
        region.probes, lower_bound, F.when(F.expr(_HAS_OTHER_ID), upper_bound)
    )
    return (
        costs.groupBy("id")
        .agg(F.min("cost").alias("closest"))
        .join(count_ids_in_range(region), "id")
    )
