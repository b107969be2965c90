"""Tests for review statistics and text reports, using small tables with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from nearsay.operators import reviews as stats
from nearsay.operators.text import reports
from tests.helpers import assert_rows_equal, create_df, collect_rows

REVIEWS = [
    ("A", 10.0, "u1", 5.0, "abcd"),
    ("A", None, "u1", 4.0, " 👍b "),
    ("no such book", 5.0, "u1", 5.0, "x"),
    ("A", 10.0, "u1", 3.5, "low"),
    ("A", 10.0, None, None, None),
    ("A", 10.0, "u1", 5.0, "   "),
    ("A", 10.0, "u1", 5.0, None),
    ("", 10.0, "u1", 5.0, "ok"),
    (None, 10.0, "u1", 5.0, "ok"),
    (" ", 1.0, "", 4.0, "\t"),
    ("B", None, None, 4.0, "four"),
]
BOOKS = [
    ("A", "[Art, Law]"),
    ("B", None),
    ("B", None),
    (" ", None),
    ("", "empty"),
    (None, "null"),
    ("a", "case"),
]

ANNOTATED = [
    (1, "t", ["positive"], ["Ada", "Ada", "Rome"], ["NNP", "VB", "NNP"]),
    (2, "t", ["negative"], ["Rome", "ada", "O'Neil", "O’Neil"], ["NNP", "JJ"]),
    (3, "u", ["positive", "negative"], ["Oslo"], ["NN"]),
    (4, "u", [], ["Lima", "Lima"], ["DT"]),
    (5, "v", ["positive"], [], []),
]


@pytest.fixture
def reviews(spark):
    return create_df(
        spark,
        "title string, price double, user_id string, score double, text string",
        REVIEWS,
    )


@pytest.fixture
def kept(reviews):
    return stats.filter_reviews(reviews)


@pytest.fixture
def books(spark):
    return create_df(spark, "title string, categories string", BOOKS)


@pytest.fixture
def annotated(spark):
    array_fields = ", ".join(
        f"{name}_result array<string>" for name in ("sentiment", "entities", "pos")
    )
    return create_df(spark, f"doc_id int, title string, {array_fields}", ANNOTATED)


def test_filter_audit_accounts_for_every_review(reviews):
    counts = [
        ("kept", 5, 1),
        ("no_score", 1, 1),
        ("low_score", 1, 0),
        ("no_text", 1, 0),
        ("blank_text", 1, 0),
    ]
    assert_rows_equal(
        stats.filter_audit(reviews),
        [(*row, row[1] / 11) for row in [*counts, ("no_title", 2, 0)]],
    )


def test_text_length_counts_code_points_without_trimming(kept):
    assert collect_rows(stats.score_stats(kept)) == [
        (4.0, 3, 3.0, 1, 4),
        (5.0, 2, 2.5, 1, 4),
    ]
    assert_rows_equal(stats.user_stats(kept), [("u1", 3, 14 / 3, 3.0)])


def test_duplicate_book_fan_out_counts_toward_review_threshold(kept, books):
    expected = [("u1", "[Art, Law]", 2, 4.5, 10.0), (None, None, 2, 4.0, None)]
    assert_rows_equal(stats.user_category_stats(kept, books), expected)


def test_join_audit_reports_unmatched_and_duplicate_titles(kept, books):
    audit = stats.book_join_audit(kept, books)
    assert collect_rows(audit) == [
        ("B", "several_books", 1, 2, 2),
        ("no such book", "no_book", 1, 0, 0),
    ]


def test_duplicate_book_does_not_inflate_category_ranking(kept, books):
    top_books = stats.top_books_per_category(kept, books, 1)
    assert collect_rows(top_books) == [
        (None, " ", 1, 1, 4.0),
        ("[Art, Law]", "A", 1, 2, 4.5),
    ]


def test_user_count_includes_empty_id_and_excludes_null_id(kept, books):
    assert collect_rows(stats.approx_users_per_category(kept, books)) == [
        (None, 3, 1),
        ("[Art, Law]", 2, 1),
    ]
    assert collect_rows(
        stats.approx_users_per_category(kept.filter("title = 'B'"), books)
    ) == [(None, 2, 0)]


def test_polarity_filter_uses_membership_for_arrays_and_equality_for_strings(annotated):
    assert collect_rows(
        reports.filter_by_polarity(annotated, "positive").select("doc_id")
    ) == [(1,), (3,), (5,)]
    string_df = annotated.withColumn(
        "sentiment_result", F.array_join("sentiment_result", ";")
    )
    assert collect_rows(
        reports.filter_by_polarity(string_df, "positive").select("doc_id")
    ) == [(1,), (5,)]


def test_sentiment_distribution_groups_by_entire_array(annotated):
    expected = [
        (["positive"], 2, 0.4),
        (["negative"], 1, 0.2),
        (["positive", "negative"], 1, 0.2),
        ([], 1, 0.2),
    ]
    assert_rows_equal(
        reports.sentiment_distribution(annotated, "sentiment_result"), expected
    )


def test_entity_comparison_matches_outer_join_of_polarity_frequencies(annotated):
    expected = [
        ("Ada", 2, 0),
        ("Oslo", 1, 1),
        ("O’Neil", 0, 1),
        ("Rome", 1, 1),
        ("ada", 0, 1),
    ]
    assert collect_rows(reports.entity_comparison(annotated)) == expected
    positive, negative = (
        reports.entity_frequency(annotated, label) for label in ("positive", "negative")
    )
    assert (
        collect_rows(
            positive.join(negative.toDF("entity", "other"), "entity", "outer").fillna(0)
        )
        == expected
    )
    assert [row.entity for row in positive.collect()] == ["Ada", "Oslo", "Rome"]


def test_rankings_include_zero_counts_and_break_ties_by_code_point(annotated):
    ranked = reports.top_entities_by_polarity(annotated, 4).filter("rank = 4")
    assert collect_rows(ranked) == [
        ("negative", 4, "ada", 0, 1),
        ("positive", 4, "O’Neil", 0, 1),
    ]
    top_entities = reports.top_entities_per_group(annotated, "title", 1)
    assert collect_rows(top_entities) == [
        ("t", "Ada", 1, 2, 2, 0),
        ("u", "Lima", 1, 2, 0, 0),
    ]


def test_pos_frequency_by_polarity(annotated):
    negative = [("negative", tag, 1) for tag in ("JJ", "NN", "NNP")]
    positive = [("positive", "NN", 1), ("positive", "NNP", 2), ("positive", "VB", 1)]
    assert collect_rows(reports.pos_frequency(annotated)) == negative + positive


def test_pos_share_is_null_for_rating_group_without_tokens(annotated):
    rated = annotated.withColumn("score", F.expr("if(doc_id = 2, 4, 3)"))
    assert collect_rows(reports.pos_share_by_rating(rated)) == [
        ("JJ", 1, 0, 0.5, None),
        ("NNP", 1, 0, 0.5, None),
    ]
