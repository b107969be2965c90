"""Test source mixing against reference water-filling and highest-quotient apportionment implementations."""

import math
from collections import Counter

import pytest

from nearsay.llm import queries
from nearsay.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.helpers import assert_rows_equal, sort_rows, get_physical_plan
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    generate_prose,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id bigint, source string, text string"
RECIPE = MixConfig(
    (3, 1, 2), scale=1.5, max_repeats=2, block_words=16, min_blocks=1, shard_blocks=50
)


def make_corpus():
    sources = ["hot"] * 5 + ["a", "B", "é", "\U0001f600", "\uffff", "", None]
    rows = [
        (doc_id, sources[doc_id % 12], generate_prose(5 + doc_id * 7 % 90, doc_id))
        for doc_id in range(120)
    ]
    edge_cases = [
        (200, "a", None),
        (201, "wordless", " \n"),
        (202, "B", generate_prose(3000, 0)),
        (None, "hot", "no id at all"),
    ]
    return [*rows, *edge_cases, rows[0], rows[0], (1, "a", "an id used twice")]


def compute_expected_targets(sizes, config):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, config.scale * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > config.max_repeats * sizes[source]
        ]
        if not capped_sources:
            return {source: (targets | shares)[source] for source in sorted_sources}
        for source in capped_sources:
            targets[source] = float(config.max_repeats * sizes[source])
            remaining -= targets[source]
            del weights[source]


def assert_plan(planned, rows, config, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes, config)
    expected = [
        (doc_id, source, len(split_words(text)), sizes[source])
        for doc_id, source, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.source, row.size, row.source_size) for row in planned
    ) == sort_rows(expected)
    for row in planned:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= tolerance
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, make_corpus(), SCHEMA), RECIPE)


@pytest.fixture(scope="module")
def planned(mix):
    return mix.documents.collect()


def test_each_source_is_within_one_block_of_target(mix, planned, capsys):
    assert_plan(planned, make_corpus(), RECIPE, RECIPE.block_words)
    assert not any(
        node in get_physical_plan(mix.documents, capsys)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_quotas_match_highest_quotient_apportionment(mix, planned):
    by_source = {row.source: row.target for row in planned}
    targets = {
        source: by_source[source]
        for source in sorted(by_source, key=lambda name: (name is None, name))
    }
    max_blocks = {
        row.source: math.ceil(2 * row.source_size / RECIPE.block_words)
        for row in planned
    }
    allocated, quotas = Counter(), Counter()
    for block_index in range(
        math.ceil(round(sum(targets.values())) / RECIPE.block_words)
    ):
        candidates = [
            source for source in targets if allocated[source] < max_blocks[source]
        ]
        selected_source = max(
            candidates, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected_source] += 1
        quotas[block_index // RECIPE.shard_blocks, selected_source] += 1
    assert_rows_equal(mix.quotas, [(*key, count) for key, count in quotas.items()])


def test_mixed_word_counts_match_plan_regardless_of_partitioning(spark, planned):
    df = documents(spark, make_corpus()[::-1], SCHEMA).repartition(3)
    mixed_df = mix_documents(df, RECIPE)
    actual = Counter()
    expected = Counter()
    mixed_rows = mixed_df.collect()
    input_rows = make_corpus()
    for row in mixed_rows:
        assert any(
            [row.doc_id, row.source] == key and row.text in text
            for *key, text in input_rows
        )
        actual[row.doc_id, row.source] += len(split_words(row.text))
    for row in planned:
        expected[row.doc_id, row.source] += row.taken
    assert actual == expected and mixed_df.columns == df.columns
    assert_columns_preserved(mixed_rows)


def test_named_weights_exclude_other_sources_and_respect_max_repeats(spark):
    mix = plan_mix(
        documents(spark, make_corpus(), SCHEMA),
        MixConfig({"a": 1, None: 2}, scale=5, max_repeats=3),
    )
    assert all(
        row.taken == 3 * row.size * (row.source in ("a", None))
        for row in mix.documents.collect()
    )


def test_sources_too_small_for_a_block_still_meet_targets(spark):
    sizes = [("big", 10_240), ("tiny", 60), ("tiny", 40), *[("rare", 30)] * 100]
    df = documents(
        spark,
        [
            (doc_id, source, "word " * size)
            for doc_id, (source, size) in enumerate(sizes)
        ],
        SCHEMA,
    )
    mix = plan_mix(
        df,
        MixConfig(
            {"big": 100, "tiny": 100, "rare": 1},
            max_repeats=2,
            min_blocks=1,
            shard_blocks=2,
        ),
    )
    sampled_words, targets = Counter(), {}
    for row in mix.documents.collect():
        sampled_words[row.source] += row.taken
        targets[row.source] = round(row.target)
    assert (
        (sampled_words["tiny"], sampled_words["rare"])
        == (targets["tiny"], targets["rare"])
        == (200, 130)
    )
    assert abs(sampled_words["big"] - targets["big"]) <= 1024
    assert_rows_equal(
        mix.quotas.filter("shard >= 6"), [(6, "big", 1), (6, "tiny", 1), (7, "rare", 1)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(documents(spark, [], SCHEMA), RECIPE).documents.collect() == []


@pytest.mark.parametrize(
    "fields",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_repeats": 0}],
)
def test_rejects_invalid_config(fields):
    with pytest.raises(ValueError):
        MixConfig(**fields)


def test_mix_query(spark, small_data_dir):
    rows = read_table_rows(small_data_dir, "documents", "doc_id", "source", "text")
    assert_plan(
        queries.source_mix(spark, small_data_dir).collect(),
        rows,
        queries.TRAINING_MIX,
        16,
    )
