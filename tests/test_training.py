"""Tests for model training on small synthetic datasets, including invalid sentences."""

import math

import pytest

from nearsay.jobs import models as jobs
from nearsay.operators.text.features import NER_TAGGER_WITHOUT_POS, POS_TAGGER
from nearsay.operators.text.tagging import with_tags
from nearsay.sources.tables import SCHEMAS, read_table
from nearsay.training import sentiment, taggers
from tests.helpers import assert_rows_equal, create_df, collect_rows

INVALID_SENTENCES = [
    (None, None, None),
    ([], [], []),
    (["a", None], ["X", "X"], ["O", "O"]),
    (["a", ""], ["X", "X"], ["O", "O"]),
    (["a"], ["X", "X"], ["O", "O"]),
    (["a"], [None], [None]),
    (["a"], None, None),
]


def make_sentences_df(spark, sentences):
    return create_df(
        spark,
        SCHEMAS["tagged_sentences"],
        [(sentence_id, *row, None) for sentence_id, row in enumerate(sentences, 1)],
    )


def make_examples_df(spark, examples):
    schema = "doc_id bigint, text string, label string"
    return create_df(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(examples, 1)]
    )


def test_transitions_include_unseen_pairs_and_skip_invalid_sentences(spark):
    sentences_df = make_sentences_df(
        spark, [(["a", "b", "c"], None, ["B-X", "O", "O"]), *INVALID_SENTENCES]
    )
    transitions_df = taggers.fit_transitions(
        taggers.labelled_documents(sentences_df, label="entity_tags")
    )
    expected_counts = [
        ("<s>", "B-X", 1),
        ("<s>", "O", 0),
        ("B-X", "B-X", 0),
        ("B-X", "O", 1),
        ("O", "B-X", 0),
        ("O", "O", 1),
    ]
    assert_rows_equal(
        transitions_df, [(*row, math.log((row[2] + 1) / 3)) for row in expected_counts]
    )


@pytest.mark.parametrize(
    ("train", "tags"),
    [
        (jobs.train_pos_tagger, ["VB", "NNP"]),
        (jobs.train_entity_tagger, ["O", "B-PER"]),
    ],
)
def test_taggers_handle_unseen_words_without_leaking_held_out_tags(
    spark, output, train, tags
):
    train_sentences = [
        (["see", name], ["VB", "NNP"], ["O", "B-PER"])
        for name in ("Ada", "Bo", "Cy", "Di")
    ]
    sentences_df = make_sentences_df(
        spark,
        [
            *train_sentences,
            (["see", "Unseen"], ["LEAK", "LEAK"], ["LEAK", "LEAK"]),
            *INVALID_SENTENCES,
        ],
    )
    assert collect_rows(train(sentences_df, output)) == [
        (5, 0, "see", "LEAK", tags[0]),
        (5, 1, "Unseen", "LEAK", tags[1]),
    ]
    assert collect_rows(
        read_table(spark, output, "tag_weights").select("tag").distinct()
    ) == [(tag,) for tag in sorted(tags)]


def test_word_vectors_determine_entity_type_of_unseen_name(spark):
    entity_types = {
        "Ada": "PER",
        "Bo": "PER",
        "Cy": "PER",
        "Di": "PER",
        "Rome": "LOC",
        "Ulm": "LOC",
        "Oz": "LOC",
        "Ur": "LOC",
    }
    sentences = [
        (["see", name], None, ["O", f"B-{entity_type}"])
        for name, entity_type in entity_types.items()
    ]
    documents_df = taggers.labelled_documents(
        make_sentences_df(spark, sentences), label="entity_tags"
    )
    vectors_by_type = {"PER": [1.0, -1.0], "LOC": [-1.0, 1.0]}
    vectors_df = create_df(
        spark,
        SCHEMAS["word_vectors"],
        [
            (name.lower(), vectors_by_type[entity_type])
            for name, entity_type in entity_types.items()
        ],
    )
    weights_df = taggers.fit_tagger(
        documents_df.filter("doc_id % 4 != 0"), NER_TAGGER_WITHOUT_POS, vectors_df
    )
    tagged_df = with_tags(
        documents_df.filter("doc_id % 4 = 0"),
        [NER_TAGGER_WITHOUT_POS],
        weights_df,
        vectors_df,
    )
    assert collect_rows(tagged_df.select("doc_id", "ner")) == [
        (4, [["O", "B-PER"]]),
        (8, [["O", "B-LOC"]]),
    ]


def test_entity_weights_use_predicted_pos_tags_and_exclude_held_out_sentences(
    spark, output
):
    train_sentences = [
        (["see", name], ["HAND", "HAND"], ["O", "B-PER"])
        for name in ("Ada", "Bo", "Cy", "Di")
    ]
    sentences_df = make_sentences_df(
        spark,
        [
            *train_sentences,
            (["leak"], None, ["B-LEAK"]),
            (["Ulm"], None, ["B-LOC"]),
            *INVALID_SENTENCES,
        ],
    )
    pos_weights_df = create_df(
        spark,
        SCHEMAS["tag_weights"],
        [("pos", "bias", "VB", 1), ("pos", "shape=cap", "NNP", 2)],
    )
    vectors_df = create_df(
        spark, SCHEMAS["word_vectors"], [("ada", [1.0]), ("ulm", [-1.0])]
    )
    jobs.fit_entity_weights(sentences_df, pos_weights_df, vectors_df, output)
    weights = collect_rows(spark.read.parquet(f"{output}/entity_weights.parquet"))
    assert {tag for _, _, tag, _ in weights} == {"O", "B-PER", "B-LOC"}
    model_features = {
        (model, feature)
        for model, feature, *_ in weights
        if feature.startswith(("pos=", "vec=", "word=leak"))
    }
    assert model_features == {
        ("ner", "pos=VB"),
        ("ner", "pos=NNP"),
        ("ner", "vec=0"),
        ("ner_nopos", "vec=0"),
    }


def test_tag_evaluation_is_case_sensitive_and_counts_duplicate_sentences(spark):
    sentences_df = make_sentences_df(
        spark, [(["a", "b", "C"], ["NN", "nn", "NN"], None)] * 2 + INVALID_SENTENCES
    )
    weights = [
        ("pos", "bias", "NN", 1),
        ("pos", "bias", "VB", 1),
        ("pos", "shape=cap", "NNP", 2),
    ]
    documents_df = taggers.labelled_documents(sentences_df, label="pos_tags")
    scores_df = taggers.evaluate_tags(
        documents_df, POS_TAGGER, create_df(spark, SCHEMAS["tag_weights"], weights)
    )
    assert_rows_equal(
        scores_df, [("NN", 4, 4, 2, 0.5), ("NNP", 0, 2, 0, 0.0), ("nn", 2, 0, 0, 0.0)]
    )


def test_classifier_handles_negation_and_always_predicts_a_label(spark):
    model = sentiment.fit_classifier(
        make_examples_df(
            spark, [("Good", "positive")] * 9 + [("isn’t good", "negative")]
        ),
        0,
    )
    test_df = make_examples_df(
        spark,
        [
            ("so GOOD", None),
            ("It ISN’T good.", None),
            ("unheard of", None),
            ("42", None),
        ],
    )
    predictions = [row[-1] for row in collect_rows(sentiment.classify(test_df, model))]
    assert predictions == ["positive", "negative", "positive", "positive"]


def test_duplicate_examples_do_not_affect_classifier_or_tagger(spark):
    examples = [("a fine book", "positive"), ("a dull book", "negative")]
    baseline_model, model_with_duplicates = (
        sentiment.fit_classifier(
            make_examples_df(spark, examples + examples[:1] * copies), 0
        )
        for copies in (0, 50)
    )
    assert collect_rows(baseline_model) == collect_rows(model_with_duplicates)
    sentences = [
        (["see", "Ada"], ["VB", "NNP"], None),
        (["a", "book"], ["DT", "NN"], None),
    ]
    train_dfs = (
        taggers.labelled_documents(
            make_sentences_df(spark, sentences + sentences[:1] * copies),
            label="pos_tags",
        )
        for copies in (0, 50)
    )
    baseline_model, model_with_duplicates = (
        taggers.fit_tagger(train_df, POS_TAGGER) for train_df in train_dfs
    )
    assert collect_rows(baseline_model) == collect_rows(model_with_duplicates)


def test_sentiment_weights_include_only_discriminative_words(spark, output):
    examples_df = make_examples_df(
        spark, [("the fine Fine", "positive"), ("the dull", "negative")] * 4
    )
    statistics_df = jobs.fit_sentiment_weights(examples_df, output)
    expected_selected = [
        ("fine", 4, 0, math.log(5), 8.0, True),
        ("dull", 0, 4, -math.log(5), 8.0, True),
    ]
    assert_rows_equal(
        statistics_df, [*expected_selected, ("the", 4, 4, 0.0, 0.0, False)]
    )
    assert collect_rows(read_table(spark, output, "sentiment_weights")) == [
        ("dull", -1_609_438),
        ("fine", 1_609_438),
    ]


@pytest.mark.parametrize("labelled", [[], [("fine", "positive")]])
def test_no_words_are_selected_without_both_classes(spark, labelled):
    assert (
        not sentiment.word_statistics(make_examples_df(spark, labelled))
        .filter("selected OR chi2 != 0")
        .count()
    )
