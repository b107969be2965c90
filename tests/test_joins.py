"""Tests for the generic operators: skew-aware joins, connected components, rankings and upserts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nearsay.operators.components import connected_components
from nearsay.operators.frames import select_as
from nearsay.operators.joins import (
    collect_if_small,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from nearsay.operators.ranking import cap_rows, frequent_values, top_k
from nearsay.operators.upsert import upsert
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.helpers import (
    assert_rows_equal,
    create_df,
    find_connected_components,
    collect_rows,
)

LEFT_ROWS = (
    [("hot", n % 7) for n in range(90)]
    + [(None, 1)] * 40
    + [("a", 1), ("b", 2), ("", 3)]
)
RIGHT_ROWS = [("hot", n % 3) for n in range(12)] + [
    (None, 5),
    ("a", 6),
    ("a", 6),
    ("c", 7),
    ("", 8),
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_join_matches_builtin_join(spark, configure, how, limit):
    configure(BROADCAST_BYTES, limit)
    configure(ROWS_PER_TASK, 10)
    left = create_df(spark, "key string, a int", LEFT_ROWS)
    right = create_df(spark, "key string, b int", RIGHT_ROWS)
    assert collect_rows(lookup_join(left, right, ["key"], how)) == collect_rows(
        left.join(right, "key", how)
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(ROWS_PER_TASK, 100)
    facts = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined = salted_join(facts, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        n for _, n in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_join_evaluates_expensive_inputs_once(spark, configure, limit):
    configure(BROADCAST_BYTES, limit)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    facts, lookup = (
        spark.range(0, size, 1, 1).mapInArrow(count_rows, "id bigint")
        for size in (100, 10)
    )
    assert (
        len(lookup_join(facts, lookup, ["id"]).collect()) == 10
        and rows_read.value == 110
    )


def test_only_tables_within_size_limit_are_broadcast_or_collected(spark, configure):
    configure(BROADCAST_BYTES, 10_000)
    compressible_df = spark.range(20).selectExpr(
        "array(struct(repeat('x', 400))) AS nested"
    )
    assert fits_broadcast(compressible_df) and fits_broadcast(compressible_df.limit(0))
    assert collect_if_small(compressible_df, compressible_df) is None


@pytest.mark.parametrize("rows_per_task", [60, 1_000_000])
def test_connected_components_on_long_chains_stars_and_random_edges(
    spark, configure, rows_per_task
):
    configure(ROWS_PER_TASK, rows_per_task)
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    rng.shuffle(edges)
    expected = [
        (node, min(ids), len(ids))
        for node, ids in find_connected_components(edges).items()
        if len(ids) > 1
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_top_k_breaks_ties_and_keeps_null_groups(spark):
    tied_rows = [(None, "b", 1), (None, "a", 1), (None, "Z", 1), ("p", "c", 0)]
    df = create_df(spark, "part string, name string, n int", tied_rows)
    assert collect_rows(top_k(df, "n", "name", 2, ["part"])) == [
        (None, "Z", 1, 1),
        (None, "a", 1, 2),
        ("p", "c", 0, 1),
    ]
    assert collect_rows(top_k(df, "n", "name", 1)) == [(None, "Z", 1, 1)]


def test_cap_rows_keeps_smallest_keys_regardless_of_partitioning(spark, configure):
    configure(ROWS_PER_TASK, 100)
    df = spark.range(-500, 50_000, 3).repartition(7)
    assert collect_rows(cap_rows(df, 40, "id")) == [
        (key,) for key in range(-500, -380, 3)
    ]
    assert cap_rows(df, 40).count() == 40


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    values = [f"common {n % 10}" if n % 4 == 0 else f"rare {n}" for n in range(40_000)]
    estimates = dict(
        collect_rows(
            frequent_values(
                create_df(spark, "name string", [(value,) for value in values]),
                "name",
                0.015,
            )
        )
    )
    exact_counts = Counter(values)
    assert estimates.keys() == {
        value for value in exact_counts if value.startswith("common")
    }
    assert all(
        abs(n - exact_counts[value]) <= 0.015 / 4 * len(values)
        for value, n in estimates.items()
    )


def test_upsert_replaces_all_rows_for_key_with_latest_record(spark):
    existing = create_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)],
    )
    updates = create_df(
        spark,
        "key string, value int, n int",
        [("a", 5, 1), ("a", None, 2), ("A", 6, 3), (None, 7, 4)],
    )
    expected = [
        ("a", None, "updated"),
        ("A", 6, "inserted"),
        ("b", 3, "kept"),
        ("b", 3, "kept"),
        (None, 4, "kept"),
    ]
    assert_rows_equal(upsert(existing, updates, "key", "n"), expected)


def test_select_as_handles_special_characters_in_column_names(spark):
    df = spark.range(1).selectExpr("1 AS `review/text`", "2 AS `a.b c`", "3 AS other")
    assert select_as(
        df, {"a.b c": "first", "review/text": "text"}
    ).first().asDict() == {"first": 2, "text": 1}
