"""Test URL rules against a Python reference and the boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from nearsay.llm import queries
from nearsay.llm.boosting import BoostingParams
from nearsay.llm.queries import URL_RULES
from nearsay.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_by_rules,
    with_features,
)
from tests.helpers import create_df, sort_rows, get_physical_plan
from tests.llm.samples import documents, read_table_rows

SCHEMA = "page_id bigint, url string"

EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.net/",
    "://",
    "http://a.net",
    "http://a.net?x=/en/",
    "HTTP://WWW.Example.NET/en/1#top",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://net/",
    "http://planet/",
    "http://a.net:80/",
    "x://É.org/fr/\nline?q",
    "http://a.com/?next=http://b.net/",
    "http://example.com/de",
    "http://b.example.com/de/",
    "http://example.org/fr/" + "long/" * 20_000,
]


def get_reference_decision(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matches, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def assert_decisions(result, rows):
    actual = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (page_id, *get_reference_decision(url)) for page_id, url in rows
    )
    assert all(
        row.verdict == ("block" if row.p_block > 0.5 else "allow")
        for row in result
        if row.rule is None
    )


def make_labelled_urls(count, seed):
    """Generate (url, blocked) pairs: benign URLs and three blocked patterns, each identified by different features."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices("aeinorst", k=rng.randint(4, 9)))

    url_factories = [
        lambda: (
            f"https://{random_word()}.{rng.choice(['com', 'org'])}/{random_word()}/{random_word()}",
            False,
        ),
        lambda: (
            f"https://www.{random_word()}.com/{rng.randrange(10**6)}?page=2",
            False,
        ),
        lambda: (f"https://{random_word()}.zip/{random_word()}/{random_word()}", True),
        lambda: (
            f"https://{random_word()}{rng.randrange(100, 10**5)}.com/{random_word()}",
            True,
        ),
        lambda: (
            f"https://{random_word()}.org/{random_word()}?"
            + "&".join(f"{key}=1" for key in random_word()),
            True,
        ),
    ]
    return [rng.choice(url_factories)() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (url, blocked != (index % 25 == 0))
        for index, (url, blocked) in enumerate(make_labelled_urls(1500, 0))
    ]
    rows = [*noisy_rows, (None, True), ("http://unlabelled.example/", None)]
    return fit_url_model(
        documents(spark, rows, "url string, blocked boolean"),
        BoostingParams(n_trees=4, depth=2),
    )


def test_classifies_held_out_urls_without_python_udfs(spark, model, capsys):
    held_out = make_labelled_urls(500, 1)
    result_df = classify_urls(
        create_df(
            spark, SCHEMA, [(index, url) for index, (url, _) in enumerate(held_out)]
        ),
        [],
        model,
    )
    assert sum(
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in result_df.collect()
    ) >= 0.97 * len(held_out)
    assert len(model.trees.trees) > 1 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df, capsys)
    )


def test_extracts_url_features(spark, model):
    url = "http://a-1.b.zip/x/y2?p=1&q#f"
    (row,) = with_features(
        create_df(spark, "url string", [(url,)]), model.suffixes
    ).collect()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert (
        row.host_length,
        row.host_depth,
        row.host_hyphens,
        row.path_depth,
        row.n_parameters,
    ) == (9, 3, 1, 2, 2)
    assert (row.digit_percent, row.url_entropy) == (300 // len(url), int(20 * entropy))
    assert row.suffix_1_blocked >= 18 and (row.suffix_2_blocked, row.suffix_2_seen) == (
        10,
        0,
    )


def test_entropy_distinguishes_non_ascii_characters(spark, model):
    def scaled_entropy(text):
        return int(
            -20
            * sum(
                count / len(text) * math.log2(count / len(text))
                for count in Counter(text).values()
            )
        )

    hosts = [
        "яяяяяяя.рф",
        "жщфыцъю.рф",
        "例子测试.example",
        "\U0001f600\U0001f601\U0001f601.example",
    ]
    features_df = with_features(
        create_df(spark, "url string", [(f"http://{host}/é",) for host in hosts]),
        model.suffixes,
    )
    actual = {
        row.host: (row.host_entropy, row.url_entropy) for row in features_df.collect()
    }
    assert actual == {
        host: (scaled_entropy(host), scaled_entropy(f"http://{host}/é"))
        for host in hosts
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark, model):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[6]),
        (6, EDGE_CASE_URLS[6]),
    ]
    assert_decisions(
        classify_urls(documents(spark, rows, SCHEMA), URL_RULES, model).collect(), rows
    )


def test_model_fitted_on_empty_input_blocks_nothing(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_url_model(label_by_rules(empty_df, URL_RULES))
    assert classify_urls(empty_df, URL_RULES, model).collect() == []
    assert (
        classify_urls(
            create_df(spark, SCHEMA, [(1, "http://a.com/")]), URL_RULES, model
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_query(spark, data_dir):
    assert_decisions(
        queries.url_verdicts(spark, data_dir).collect(),
        read_table_rows(data_dir, "pages", "page_id", "url"),
    )
