"""Tests for the named queries: parity with reference SQL, error bounds and physical plans."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nearsay.jobs.models import fit_entity_network
from nearsay.operators.text.features import NER_TAGGER, NER_TAGGER_WITHOUT_POS
from nearsay.operators.text.segments import token_table
from nearsay.operators.text.tagging import replace_taggers
from nearsay.plans import (
    deliveries,
    deliveries_sql,
    proximity,
    proximity_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
    text,
    text_reports,
    text_reports_sql,
    text_sql,
    training,
    training_sql,
)
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK
from nearsay.sources.tables import read_table
from nearsay.training.taggers import evaluate_taggers, labelled_documents
from tests.helpers import (
    assert_matches_sql,
    extract_mentions,
    get_physical_plan,
    collect_rows,
    sql_rows,
)

SQL_BY_JOB = {
    proximity.proximity_pairs_job: proximity_sql.PROXIMITY_PAIRS,
    proximity.near_connected_job: proximity_sql.NEAR_CONNECTED,
    proximity.handshake_counts_job: proximity_sql.HANDSHAKE_COUNTS,
    proximity.people_file_load: proximity_sql.PEOPLE_FILE_LOAD,
    proximity.people_files_consistency: proximity_sql.PEOPLE_FILES_CONSISTENCY,
    proximity.flag_connected_people: proximity_sql.FLAG_CONNECTED_PEOPLE,
    proximity.neighbor_counts: proximity_sql.NEIGHBOR_COUNTS,
    proximity.nearest_connected: proximity_sql.NEAREST_CONNECTED,
    proximity.people_out_of_reach: proximity_sql.PEOPLE_OUT_OF_REACH,
    proximity.neighbor_counts_by_radius: proximity_sql.NEIGHBOR_COUNTS_BY_RADIUS,
    proximity.top_connected_by_reach: proximity_sql.TOP_CONNECTED_BY_REACH,
    proximity.exposure_by_age: proximity_sql.EXPOSURE_BY_AGE,
    proximity.contact_clusters: proximity_sql.CONTACT_CLUSTERS,
    proximity.contact_hops: proximity_sql.CONTACT_HOPS,
    proximity.dense_crowds: proximity_sql.DENSE_CROWDS,
    deliveries.review_statistics_job: deliveries_sql.REVIEW_STATISTICS,
    deliveries.reviews_csv_load: deliveries_sql.TYPED_REVIEWS,
    deliveries.review_text_multiline_load: deliveries_sql.MULTILINE_REVIEW_TEXTS,
    deliveries.csv_file_validation: deliveries_sql.FILE_VALIDATION,
    deliveries.csv_column_types: deliveries_sql.COLUMN_TYPES,
    deliveries.csv_all_columns_job: deliveries_sql.JOINED_CELLS,
    deliveries.books_csv_upsert: deliveries_sql.MERGED_BOOKS,
    reviews.qualifying_reviews: reviews_sql.QUALIFYING_REVIEWS,
    reviews.qualifying_reviews_csv_export: reviews_sql.EXPORTED_REVIEWS,
    reviews.review_filter_audit: reviews_sql.FILTER_AUDIT,
    reviews.review_score_stats: reviews_sql.SCORE_STATS,
    reviews.review_user_stats: reviews_sql.USER_STATS,
    reviews.review_book_join: reviews_sql.REVIEWS_WITH_BOOKS,
    reviews.user_category_stats: reviews_sql.USER_CATEGORY_STATS,
    reviews.book_join_audit: reviews_sql.BOOK_JOIN_AUDIT,
    reviews.top_books_per_category: reviews_sql.TOP_BOOKS_PER_CATEGORY,
    text.capped_documents: text_sql.FIRST_DOCUMENTS,
    text.review_sentences: text_sql.REVIEW_SENTENCES,
    text.review_tokens: text_sql.REVIEW_TOKENS,
    text.normalized_tokens: text_sql.NORMALIZED_TOKENS,
    text.spelling_corrections: text_sql.SPELLING_CORRECTIONS,
    text.token_vectors: text_sql.TOKEN_VECTORS,
    text.vector_coverage: text_sql.WORDS_WITHOUT_VECTORS,
    text.review_sentiment: text_sql.REVIEW_SENTIMENT,
    text.sentence_sentiment: text_sql.SENTENCE_SENTIMENT,
    text.pos_tags: text_sql.POS_TAGS,
    text.entity_tags: text_sql.ENTITY_TAGS,
    text.entity_tags_without_pos: text_sql.ENTITY_TAGS_WITHOUT_POS,
    text.entity_chunks: text_sql.HAND_TAGGED_MENTIONS,
    text.entity_mentions: text_sql.ENTITY_MENTIONS,
    text.annotated_reviews: text_sql.ANNOTATED_REVIEWS,
    text.annotated_review_strings: text_sql.ANNOTATED_REVIEW_STRINGS,
    text_reports.review_text_job: text_reports_sql.TEXT_REPORTS,
    text_reports.cleaned_review_text_job: text_reports_sql.CLEANED_TEXT_REPORTS,
    text_reports.stored_annotation_reports_job: text_reports_sql.WHOLE_ANNOTATION_REPORTS,
    text_reports.sentiment_distribution: text_reports_sql.SENTIMENT_DISTRIBUTION,
    text_reports.sentiment_by_score: text_reports_sql.SENTIMENT_BY_SCORE,
    text_reports.category_sentiment: text_reports_sql.CATEGORY_SENTIMENT,
    text_reports.entity_sentiment_frequency: text_reports_sql.ENTITY_SENTIMENT_FREQUENCY,
    text_reports.positive_entity_frequency: text_reports_sql.POSITIVE_ENTITY_FREQUENCY,
    text_reports.negative_entity_frequency: text_reports_sql.NEGATIVE_ENTITY_FREQUENCY,
    text_reports.entity_comparison: text_reports_sql.ENTITY_COMPARISON,
    text_reports.top_entities_by_polarity: text_reports_sql.TOP_ENTITIES_BY_POLARITY,
    text_reports.top_entities_per_book: text_reports_sql.TOP_ENTITIES_PER_BOOK,
    text_reports.pos_frequency_by_polarity: text_reports_sql.POS_FREQUENCY_BY_POLARITY,
    text_reports.pos_share_by_rating: text_reports_sql.POS_SHARE_BY_RATING,
    text_reports.entity_tag_frequency: text_reports_sql.ENTITY_TAG_FREQUENCY,
    training.sentiment_weights_fit: training_sql.WORD_STATISTICS,
    training.spelling_dictionary_fit: training_sql.FREQUENT_WORDS,
    training.entity_transitions_fit: training_sql.ENTITY_TRANSITIONS,
    training.entity_model_evaluation: training_sql.ENTITY_MODEL_SCORES,
    training.pos_model_evaluation: training_sql.POS_MODEL_SCORES,
    streams.stream_near_connected: proximity_sql.NEAR_PEOPLE,
    streams.stream_neighbor_counts: proximity_sql.NEIGHBOR_COUNTS,
    streams.stream_score_stats: reviews_sql.SCORE_STATS,
    streams.stream_user_category_stats: reviews_sql.USER_CATEGORY_STATS,
    streams.stream_monthly_sentiment: streams_sql.MONTHLY_SENTIMENT,
    streams.stream_annotate_reviews: streams_sql.JOINED_ANNOTATIONS,
}


@pytest.mark.parametrize("query", SQL_BY_JOB)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_JOB[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        proximity.flag_connected_people,
        deliveries.books_csv_upsert,
        deliveries.review_text_multiline_load,
        reviews.review_book_join,
        reviews.user_category_stats,
        text.vector_coverage,
        text.annotated_reviews,
        text_reports.cleaned_review_text_job,
        training.entity_model_evaluation,
        streams.stream_user_category_stats,
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, small_data_dir, configure, query
):
    configure(BROADCAST_BYTES, 0)
    configure(ROWS_PER_TASK, 50)
    assert_matches_sql(query(spark, small_data_dir), SQL_BY_JOB[query], small_data_dir)


@pytest.mark.parametrize(
    "query",
    [
        proximity.handshake_counts_job,
        proximity.nearest_connected,
        proximity.contact_hops,
        deliveries.review_statistics_job,
        deliveries.csv_all_columns_job,
        deliveries.review_text_multiline_load,
        reviews.qualifying_reviews_csv_export,
        text_reports.sentiment_distribution,
        text.spelling_corrections,
        training.pos_model_evaluation,
    ],
)
def test_query_matches_sql_on_edge_case_data(spark, odd_data_dir, query):
    assert_matches_sql(query(spark, odd_data_dir), SQL_BY_JOB[query], odd_data_dir)


def test_approx_neighbor_counts_are_bounded_by_exact_counts_at_nearby_radii(
    spark, data_dir
):
    bounds = sql_rows(proximity_sql.WIDE_NEIGHBOR_BOUNDS, data_dir)
    estimates = dict(
        collect_rows(proximity.approx_wide_neighbor_counts(spark, data_dir))
    )
    assert estimates.keys() == {anchor for anchor, _, _ in bounds}
    assert all(low <= estimates[anchor] <= high for anchor, low, high in bounds)


def test_people_files_job_samples_ten_percent_of_ids_with_one_flag_per_id(
    spark, data_dir
):
    flagged_df = proximity.people_files_job(spark, data_dir)
    assert_matches_sql(flagged_df.drop("handshake"), "FROM people", data_dir)
    flags = collect_rows(flagged_df.select("person_id", "handshake").distinct())
    assert len(flags) == len(dict(flags))
    sampled_fraction = sum(flag == "yes" for _, flag in flags) / len(flags)
    assert abs(sampled_fraction - 0.1) <= 1.5 / math.sqrt(len(flags))


def test_approx_user_counts_are_within_five_percent(spark, data_dir):
    exact = {
        category: counts
        for category, *counts in sql_rows(reviews_sql.USERS_PER_CATEGORY, data_dir)
    }
    estimates = collect_rows(reviews.approx_users_per_category(spark, data_dir))
    assert len(estimates) == len(exact)
    for category, n_reviews, n_users in estimates:
        assert n_reviews == exact[category][0]
        assert n_users == pytest.approx(exact[category][1], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = dict(sql_rows(reviews_sql.SORTED_TEXT_LENGTHS, data_dir))
    estimates = collect_rows(reviews.approx_text_length_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for score, n, *approx_lengths in estimates:
        assert n == len(exact[score])
        for quantile, length in zip((0.5, 0.9, 0.99), approx_lengths):
            ranks = range(
                bisect.bisect_left(exact[score], length) + 1,
                bisect.bisect_right(exact[score], length) + 1,
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_frequent_entities_respect_support_threshold(spark, data_dir):
    counts = [
        row
        for row in sql_rows(text_reports_sql.ENTITY_SENTIMENT_FREQUENCY, data_dir)
        if row[0]
    ]
    totals = Counter()
    for sentiment, _, n in counts:
        totals[sentiment] += n
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(text_reports.approx_frequent_entities(spark, data_dir))
    }
    assert estimates and estimates.keys() <= {row[:2] for row in counts}
    for sentiment, entity, n in counts:
        if (sentiment, entity) in estimates:
            assert n >= 0.001 * totals[sentiment]
            assert abs(estimates[sentiment, entity] - n) <= 0.0005 * totals[sentiment]
        else:
            assert n < 0.002 * totals[sentiment]


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (training.review_sentiment_training, 0.75),
        (training.sentence_sentiment_training, 0.66),
    ],
)
def test_trained_sentiment_model_meets_held_out_balanced_accuracy_threshold(
    spark, data_dir, query, least
):
    predictions = collect_rows(query(spark, data_dir))
    assert all(key % 5 == 0 for key, _, _ in predictions)
    class_counts = Counter(label for _, label, _ in predictions)
    correct_counts = Counter(
        label for _, label, predicted in predictions if predicted == label
    )
    assert (
        sum(
            correct_counts[label] / class_counts[label]
            for label in ("positive", "negative")
        )
        / 2
        >= least
    )


def test_trained_pos_tagger_meets_held_out_accuracy_threshold(spark, data_dir):
    tokens = collect_rows(training.pos_tagger_training(spark, data_dir))
    assert (
        sum(label == predicted for *_, label, predicted in tokens) / len(tokens) >= 0.96
    )


def mention_f1(tokens):
    """Return mention-level F1 for ordered token rows of the form (sentence key, ..., gold tag, predicted tag)."""
    sentences = {}
    for row in tokens:
        sentences.setdefault(row[0], []).append(row)
    gold, predicted = (
        {
            (key, *mention)
            for key, rows in sentences.items()
            for mention in extract_mentions([row[col] for row in rows])
        }
        for col in (-2, -1)
    )
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def test_trained_entity_tagger_meets_held_out_f1_threshold(spark, data_dir):
    assert (
        mention_f1(collect_rows(training.entity_tagger_training(spark, data_dir)))
        >= 0.9
    )


def test_fitted_entity_weights_meet_f1_threshold_and_predict_types_from_vectors(
    spark, data_dir
):
    fitted = training.entity_weights_fit(spark, data_dir)
    vectors = read_table(spark, data_dir, "word_vectors")
    weights = replace_taggers(read_table(spark, data_dir, "tag_weights"), fitted)
    sentences = read_table(spark, data_dir, "tagged_sentences").filter(
        "sentence_id % 5 = 0"
    )
    held_out = labelled_documents(sentences, label="entity_tags")
    scores = evaluate_taggers(
        held_out, [NER_TAGGER, NER_TAGGER_WITHOUT_POS], weights, vectors
    )
    f1_checks = scores.groupBy("model").agg(
        F.expr("2 * sum(n_correct) / sum(n_gold + n_predicted) >= 0.9")
    )
    assert collect_rows(f1_checks) == [("ner", True), ("ner_nopos", True)]

    vector_weights = collect_rows(
        fitted.filter(
            "model = 'ner' AND startswith(feature, 'vec=') AND tag != 'O'"
        ).drop("model")
    )
    entity_tokens = (
        token_table(held_out, "label")
        .filter("label != 'O'")
        .join(vectors, F.lower("token") == F.col("word"))
    )
    type_matches = []
    for label, vector in entity_tokens.select("label", "vector").collect():
        tag_scores = Counter()
        for feature, tag, weight in vector_weights:
            tag_scores[tag] += weight * (vector[int(feature[4:])] > 0)
        type_matches.append(tag_scores.most_common(1)[0][0][2:] == label[2:])
    assert sum(type_matches) / len(type_matches) >= 0.6


def test_saved_network_meets_held_out_f1_threshold(spark, data_dir, output, configure):
    sentences, vectors = (
        read_table(spark, data_dir, name)
        for name in ("tagged_sentences", "word_vectors")
    )
    network = fit_entity_network(
        sentences.filter("sentence_id % 5 != 0"), vectors, output
    )
    held_out = labelled_documents(
        sentences.filter("sentence_id % 5 = 0"), gold="entity_tags"
    )
    tagged = collect_rows(network.tag(held_out, "gold"))
    assert mention_f1(tagged) >= 0.9

    # A data directory with a saved network does not need the tagged_sentences or word_vectors tables.
    read_table(spark, data_dir, "book_reviews").limit(50).write.parquet(
        f"{output}/book_reviews.parquet"
    )
    assert ("B-PER",) in collect_rows(
        text.neural_entity_tags(spark, output).select("ner")
    )
    configure(BROADCAST_BYTES, 0)
    assert collect_rows(network.tag(held_out, "gold")) == tagged


def test_network_training_reports_held_out_scores(spark, data_dir):
    scores = training.entity_network_training(spark, data_dir)
    assert (
        scores.selectExpr("2 * sum(n_correct) / sum(n_gold + n_predicted)").first()[0]
        >= 0.9
    )


def test_capped_documents_returns_first_50k_reviews_by_id(spark, output):
    reviews_df = spark.range(60_000).selectExpr(
        "60000 - id AS review_id", "'x' AS text"
    )
    reviews_df.write.parquet(f"{output}/book_reviews.parquet")
    assert collect_rows(
        text.capped_documents(spark, output).selectExpr("count(*)", "max(doc_id)")
    ) == [(50_000, 50_000)]


def test_network_tags_each_review_token_once(spark, small_data_dir):
    tagged = text.neural_entity_tags(spark, small_data_dir).filter(
        "ner RLIKE '^(O|[BI]-[A-Z]+)$'"
    )
    assert_matches_sql(tagged.drop("ner"), text_sql.REVIEW_TOKENS, small_data_dir)


@pytest.mark.parametrize(
    "query",
    [
        proximity.nearest_connected,
        proximity.people_out_of_reach,
        proximity.neighbor_counts_by_radius,
        proximity.approx_wide_neighbor_counts,
    ],
)
def test_distance_joins_are_equi_joins_on_pruned_scans(
    spark, small_data_dir, capsys, query
):
    plan = get_physical_plan(query(spark, small_data_dir), capsys)
    assert not any(
        term in plan for term in ("NestedLoop", "Cartesian", "Python", "email")
    )


def test_review_filter_is_pushed_down_to_scan(spark, small_data_dir, capsys):
    plan = get_physical_plan(reviews.review_score_stats(spark, small_data_dir), capsys)
    assert "GreaterThanOrEqual(score,4.0)" in plan and "user_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        text.normalized_tokens,
        text.token_vectors,
        text.spelling_corrections,
        text.review_sentiment,
    ],
)
def test_lookups_do_not_use_python_udfs(spark, small_data_dir, capsys, query):
    assert "Python" not in get_physical_plan(query(spark, small_data_dir), capsys)


@pytest.mark.parametrize(
    "query",
    [
        text.entity_tags,
        text.entity_mentions,
        text.annotated_review_strings,
        text_reports.positive_entity_frequency,
        text_reports.top_entities_by_polarity,
        text_reports.approx_frequent_entities,
        text_reports.pos_share_by_rating,
    ],
)
def test_plan_tokenizes_once_and_has_one_arrow_udf_node(
    spark, small_data_dir, capsys, query
):
    plan = get_physical_plan(query(spark, small_data_dir), capsys)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("regexp_extract_all") == 2
