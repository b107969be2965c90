"""Upsert source rows into a target table by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.frames import columns_except
from nearsay.operators.joins import lookup_join
from nearsay.scratch import materialize


def upsert(target: DataFrame, source: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the merged table with a ``change`` column: ``kept``, ``updated`` or ``inserted``.

    For each key, the source row with the greatest ``order_by`` replaces all matching target rows.
    Source rows with a null key are skipped.
    """
    latest = F.max_by(F.struct(*columns_except(target, key)), order_by).alias("latest")
    latest_rows = materialize(
        source.dropna(subset=key).groupBy(key).agg(latest).select(key, "latest.*")
    )
    flagged_target = lookup_join(
        target, latest_rows.selectExpr(key, "true AS replaced"), [key], "left"
    )

    unchanged = flagged_target.filter("replaced IS NULL").selectExpr(
        *target.columns, "'kept' AS change"
    )
    matched_keys = flagged_target.filter("replaced").select(key, "replaced").distinct()
    upserted = latest_rows.join(matched_keys, key, "left")
    return unchanged.union(
        upserted.selectExpr(
            *target.columns, "if(replaced, 'updated', 'inserted') AS change"
        )
    )
