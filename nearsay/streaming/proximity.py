"""Streaming proximity jobs. Each micro-batch runs the skew-resistant batch operators.

Stored positions are sorted by tile, so each batch reads only the files that cover nearby tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.geometry import CONTACT_RADIUS
from nearsay.operators.frames import union_with_source
from nearsay.operators.joins import lookup_join
from nearsay.operators.proximity.grid import Grid, as_points, located
from nearsay.operators.proximity.neighbors import ids_near_anchors, neighbor_counts
from nearsay.operators.proximity.tiles import filter_nearby_tiles, with_tile
from nearsay.scratch import materialize, store
from nearsay.sources.versioned import TotalsTable, VersionedTable
from nearsay.streaming.live import LiveTable


def alert_near_connected(
    people: DataFrame, connected: DataFrame, output: str, radius: float = CONTACT_RADIUS
) -> LiveTable:
    """Append each incoming person near someone in the static ``connected`` table to ``alerts``, without duplicates."""
    alerts = VersionedTable(
        people.sparkSession, f"{output}/alerts", people.select("person_id").schema
    )
    grid = Grid(radius)
    anchors = store(
        with_tile(grid, as_points(connected, "person_id")).orderBy("tile", "id")
    )

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        nearby_ids = ids_near_anchors(
            batch_df, filter_nearby_tiles(grid, anchors, batch_df), radius
        ).toDF("person_id")
        if len(alerts):
            nearby_ids = materialize(nearby_ids)
            nearby_ids = nearby_ids.join(
                lookup_join(alerts.read(), nearby_ids, ["person_id"], "left_semi"),
                "person_id",
                "left_anti",
            )
        alerts.append(nearby_ids, label)
        alerts.compact("person_id")

    return LiveTable(
        as_points(people, "person_id"), append_alerts, alerts.read, output, ["alerts"]
    )


def track_neighbor_counts(
    people: DataFrame, connected: DataFrame, output: str, radius: float = CONTACT_RADIUS
) -> LiveTable:
    """Maintain neighbour ``counts`` for each connected person, with both inputs streaming.

    A pair is counted in the batch where its second point arrives, regardless of how old the first is.
    All points are therefore retained in the ``positions`` table. This spreads dense areas across many
    tasks, whereas a stream-stream join would keep their state under a single hot key.
    """
    spark, grid = people.sparkSession, Grid(radius)
    sides = {"person": people, "anchor": connected}
    stream = union_with_source(
        "side",
        {side: located(as_points(df, "person_id")) for side, df in sides.items()},
    )
    positions = VersionedTable(
        spark, f"{output}/positions", with_tile(grid, stream).schema
    )
    schema = stream.selectExpr("id AS anchor_id", "0L AS n_neighbors").schema
    counts = TotalsTable(spark, f"{output}/counts", schema, ["anchor_id"])

    def count_neighbors(persons: DataFrame, anchors: DataFrame) -> DataFrame:
        return neighbor_counts(
            persons.filter("side = 'person'"), anchors.filter("side = 'anchor'"), radius
        )

    def count_new_pairs(batch_df: DataFrame, label: str) -> None:
        if len(positions):
            history_df = materialize(
                grid.around(
                    filter_nearby_tiles(grid, positions.read(), batch_df), batch_df
                )
            )
            partial_counts = count_neighbors(
                batch_df, batch_df.union(history_df)
            ).union(count_neighbors(history_df, batch_df))
            increments = partial_counts.groupBy("anchor_id").agg(
                F.sum("n_neighbors").alias("n_neighbors")
            )
        else:
            increments = count_neighbors(batch_df, batch_df)
        # Commit counts before positions, so a replayed batch cannot double-count its own rows as history.
        counts.merge(increments, label)
        positions.append(with_tile(grid, batch_df).sortWithinPartitions("tile"), label)
        positions.compact("tile", "id")

    return LiveTable(
        stream, count_new_pairs, counts.read, output, ["counts", "positions"]
    )
