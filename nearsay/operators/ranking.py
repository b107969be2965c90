"""Top-k reports and row limits that avoid sorting a whole table or group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearsay.settings import ROWS_PER_TASK

_QUANTILE_ACCURACY = 10_000

# Sketches are merged in two stages, so that no single task receives one from every upstream task.
_MERGE_GROUPS = 1024


def top_k(
    df: DataFrame, order_by: str, tiebreaker: str, k: int = 20, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the largest ``order_by``, overall or ``per`` group, with a 1-based ``rank``.

    Ties are broken by ``tiebreaker`` ascending. Each task keeps only its local top ``k`` rows per
    group before the shuffle, so large groups do not cause skew.
    """
    order = [F.desc(order_by), F.asc(tiebreaker)]
    if not per:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def frequent_values(
    df: DataFrame, column: str, min_share: float, per: Sequence[str] = ()
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of their group, with their estimated count ``n``.

    Each task keeps a frequent-items sketch per group instead of a count per value. The estimation
    error is at most ``min_share / 4`` of the group's row count.
    """
    # The sketch error is at most 3.5 / max_tracked of the rows. The top 2 / min_share values include
    # every value that can meet the threshold.
    max_tracked = math.ceil(14 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketches = (
        df.groupBy(*per, F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            F.count(column).alias("total"),
        )
        .groupBy(*per)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    estimates = sketches.selectExpr(
        *per,
        "total",
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS ({column}, n)",
    )
    return estimates.filter(
        F.isnotnull(column) & (F.col("n") >= min_share * F.col("total"))
    ).drop("total")


def cap_rows(df: DataFrame, n: int = 50_000, order_by: str | None = None) -> DataFrame:
    """Limit to ``n`` arbitrary rows, or deterministically to the first ``n`` by a unique numeric ``order_by`` column."""
    if order_by is None:
        return df.limit(n)
    # orderBy().limit() sends n rows from every partition to one task. First use approximate quantiles of
    # the key to find an upper bound that filters out most rows and can be pushed down to skip files.
    key = F.col(order_by)
    row_count = df.count()
    while row_count > max(2 * n, ROWS_PER_TASK.of(df)):
        quantile = min((n + 1) / row_count + 2 / _QUANTILE_ACCURACY, 1.0)
        upper_bound = df.agg(
            F.percentile_approx(key, quantile, _QUANTILE_ACCURACY)
        ).first()[0]
        filtered = df.filter(key <= upper_bound)
        filtered_count = filtered.count()
        if not n <= filtered_count < row_count:
            break
        df, row_count = filtered, filtered_count
    return df.orderBy(key).limit(n)
