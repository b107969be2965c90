"""Global running totals, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearsay.scratch import store


def with_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add one column per keyword argument, summing its expression over all preceding rows in ``order``.

    Sums are computed within each range partition (one per shuffle partition), then offset by the totals of the
    preceding partitions. ``df`` is read twice: once to sample the range boundaries and once to partition the rows.
    """
    partitioned_df = store(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    row_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_df = totals_df.withColumns(
        {name: F.sum(name).over(offset_window) - F.col(name) for name in values}
    )
    prefix_sums = {
        name: F.col(name) + F.sum(value).over(row_window) - value
        for name, value in values.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
