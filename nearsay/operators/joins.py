"""Equi-joins that handle skewed join keys."""

import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from nearsay.scratch import materialize, store
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK, SHUFFLE_PARTITIONS

# Caps the list of hot keys, which is broadcast. A key beyond the cap is joined without salting,
# and accounts for less than 1/10,000 of the work.
_MAX_HOT_KEYS = 10_000

# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 32

_NARROW_BYTES = {"boolean": 1, "integer": 4, "float": 4}

# Logical plan operators that cost more to recompute than to materialize.
_EXPENSIVE_OPERATOR = re.compile(
    r"^[ :+-]*(?:Aggregate|Join|Window|\w*(?:Arrow|Pandas|Python)\w*) ", re.MULTILINE
)

# Cache size estimates so that a reused lookup table (e.g. in every micro-batch) is measured only once.
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Check whether the combined in-memory size of the DataFrames is within the broadcast limit.

    Sizes are estimated from the rows, because file sizes would understate highly compressible data.
    """
    for df in dfs:
        if df not in _size_cache:
            ((_size_cache[df],),) = df.selectExpr(
                f"coalesce(sum({_row_size_sql(df.schema)}), 0)"
            ).collect()
    return sum(_size_cache[df] for df in dfs) <= BROADCAST_BYTES.of(dfs[0])


def collect_if_small(*dfs: DataFrame) -> list[pa.Table] | None:
    """Collect the DataFrames as Arrow tables, or return None if together they exceed the broadcast limit."""
    return [df.toArrow() for df in dfs] if fits_broadcast(*dfs) else None


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and fall back to a salted join otherwise.

    Choosing a strategy takes an extra pass over an input, so expensive inputs are materialized first.
    """
    lookup = materialize(lookup) if _has_expensive_plan(lookup) else lookup
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(
        store(facts) if _has_expensive_plan(facts) else facts, lookup, on, how
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    cost: int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread each over several tasks.

    Each side splits the rows of a hot key into salt buckets, and every pair of left and right buckets
    is joined once. Skew is measured by a key's *output* rows, which adaptive query execution (AQE)
    cannot see. ``cost`` is the cost of one output row relative to an ordinary row.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a {how} join")
    hot_keys = materialize(
        _find_hot_keys(left, right, on, cost, split_right=how == "inner")
    )
    join_keys = [*on, "_left_part", "_right_part"]
    salted_left = _salt_and_replicate(
        left, hot_keys, on, "_left", "_right"
    ).repartition(SHUFFLE_PARTITIONS.of(left), *join_keys)
    # Without the hint, AQE may broadcast one side and coalesce the salt buckets back into one task.
    salted_right = _salt_and_replicate(right, hot_keys, on, "_right", "_left").hint(
        "merge"
    )
    return salted_left.join(salted_right, join_keys, how).drop(
        "_left_part", "_right_part"
    )


def _has_expensive_plan(df: DataFrame) -> bool:
    return bool(
        _EXPENSIVE_OPERATOR.search(
            df._jdf.queryExecution().optimizedPlan().treeString()
        )
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], cost: int, split_right: bool
) -> DataFrame:
    """Return the most skewed join keys, with the number of salt buckets for each side."""
    tagged_keys = left.selectExpr(*on, "1D AS _l", "0D AS _r").unionByName(
        right.selectExpr(*on, "0D AS _l", "1D AS _r")
    )
    counts = tagged_keys.groupBy(*on).agg(
        F.expr("greatest(sum(_l), 1) AS _l"), F.expr("greatest(sum(_r), 1) AS _r")
    )
    num_tasks = f"least(ceil(_l * _r * {cost} / {ROWS_PER_TASK.of(left)}), {4 * SHUFFLE_PARTITIONS.of(left)})"
    # Bucket counts proportional to each side's size minimize row replication.
    right_buckets = (
        f"least(greatest(floor(sqrt({num_tasks} * _r / _l)), 1), {num_tasks})"
        if split_right
        else "1L"
    )
    return (
        counts.where(f"{num_tasks} > 1")
        .orderBy(F.expr("_l * _r").desc())
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *(f"{key} AS _hot_{key}" for key in on),
            f"ceil({num_tasks} / {right_buckets}) AS _left_parts",
            f"{right_buckets} AS _right_parts",
        )
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side, and replicate it for every bucket of the other side."""
    join_condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in on))
    columns = [f"`{name}`" for name in df.columns]
    hashable = [
        column
        for column, (_, dtype) in zip(columns, df.dtypes)
        if not re.search("map<|variant", dtype)
    ]
    # Hashing the partition id spreads duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = f"xxhash64(spark_partition_id(), {', '.join(hashable)})"
    return df.join(F.broadcast(hot_keys), join_condition, "left").selectExpr(
        *columns,
        f"pmod({salt}, coalesce({side}_parts, 1)) AS {side}_part",
        f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
    )


def _row_size_sql(schema: StructType) -> str:
    return " + ".join(
        [
            f"{_ROW_OVERHEAD_BYTES}L",
            *(_value_size_sql(f"`{field.name}`", field.dataType) for field in schema),
        ]
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``value`` in bytes, including variable-length content."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _value_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size = _value_size_sql("item", data_type.elementType)
        if item_size.isdigit():
            return f"8 + {item_size} * coalesce(array_size({value}), 0)"
        return f"8 + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
    return str(_NARROW_BYTES.get(data_type.typeName(), 8))
