"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_as(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, quoting names so they can contain special characters."""
    return df.selectExpr(
        *(
            f"{_quote_identifier(old)} AS {_quote_identifier(new)}"
            for old, new in aliases.items()
        )
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``prefix`` to every column name."""
    return df.toDF(*(prefix + name for name in df.columns))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except those in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, adding each row's source name as the first column, ``source_col``."""
    return union_by_name(
        df.drop(source_col).select(F.lit(name).alias(source_col), "*")
        for name, df in dfs.items()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, for compute-heavy rows whose cost AQE cannot infer from their size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def share_of_total(count_col: str) -> Column:
    """Return each row's fraction of the column total, or null if the total is 0. Use only for small reports."""
    return F.try_divide(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
