"""Tests for text annotation against pure Python reference implementations, with broadcast and joined models."""

import itertools
import pickle
import random
import subprocess
import sys
import unicodedata

import pytest
import regex
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer

from nearsay.functions.text import SENTENCE, TOKEN
from nearsay.jobs.text import store_annotations
from nearsay.operators.text import segments, sentiment
from nearsay.operators.text.annotate import (
    Models,
    annotate,
    annotate_sentences,
    finish,
    results_as_strings,
)
from nearsay.operators.text.entities import mention_table, with_mentions
from nearsay.operators.text.features import (
    NER_TAGGER,
    NER_TAGGER_WITHOUT_POS,
    MENTION_TAGGER,
    POS_TAGGER,
    extract_features,
)
from nearsay.operators.text.reports import entity_comparison, pos_frequency
from nearsay.operators.text.scoring import tag_layers
from nearsay.operators.text.spelling import correct_spelling, with_corrections
from nearsay.operators.text.stages import annotation_stages
from nearsay.operators.text.tagging import with_tags
from nearsay.operators.text.vectors import embed_tokens, find_oov_words
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK, Setting
from nearsay.sources.tables import SCHEMAS
from tests.helpers import (
    assert_rows_equal,
    create_df,
    extract_mentions,
    get_physical_plan,
    collect_rows,
)

# All texts in this module are synthetic test data, including the typos and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\t",
    "?! 42 ...",
    "\t. Good .\n\n \n..bad\r\nAda",
    "GOOD good Good bad. BAD",
    "O'Neil’s well-known a--b 'x'",
    "café café İyi ΟΔΟΣ ǅ",
    "книга 书 👍📚 ٣ ½",
]
VOCABULARY = ["Ada", "ada", "Rome", "good", "BAD", "a", "7", ",", "O'Neil", "é"]
RNG = random.Random(11)
TEXTS = EDGE_CASE_TEXTS + [
    "\n".join(
        " ".join(RNG.choices(VOCABULARY, k=RNG.randint(1, 5)))
        for _ in range(RNG.randint(1, 3))
    )
    for _ in range(40)
]

SENTIMENT = {"good": 3, "bad": -3, "neil": -1, "i̇yi": -5, "οδος": 2, "cafe": 1}
VECTORS = {"ada": [1.0, -1.0, 0.0], "rome": [0.5, 2.0, -0.0], ",": [-1.0, 0.0, 3.0]}
TAGS = {
    "pos": ["JJ", "NN", "NNP"],
    "ner": ["B-LOC", "I-LOC", "I-PER", "O"],
    "ner_nopos": ["B-X", "I-X", "O"],
}


def split_sentences(text):
    return [
        match.strip(" ")
        for match in regex.findall(SENTENCE, text or "")
        if match.strip(" ")
    ]


def tokenize_text(text):
    return [regex.findall(TOKEN, sentence) for sentence in split_sentences(text)]


def compute_expected_sentiment(text):
    words = {word.lower() for word in regex.findall(r"\p{L}+", text or "")}
    total = sum(SENTIMENT.get(word, 0) for word in words)
    return (
        (len(words), total, "positive" if total >= 0 else "negative")
        if words
        else (0, None, None)
    )


def features_of(tokens, index, model, pos=None):
    words = ["<s>", *(token.lower() for token in tokens), "</s>"]
    word = words[index + 1]
    category = unicodedata.category(tokens[index][0])
    shape = (
        "cap"
        if category == "Lu"
        else "lower" if category[0] == "L" else "digit" if category == "Nd" else "punct"
    )
    features = [
        "bias",
        f"word={word}",
        f"suf2={word[-2:]}",
        f"suf3={word[-3:]}",
        f"shape={shape}",
    ]
    features += [f"prev={words[index]}", f"next={words[index + 2]}"]
    if model != "pos":
        features += [
            f"vec={i}" for i, value in enumerate(VECTORS.get(word, [])) if value > 0
        ]
        features += ["midcap"] if shape == "cap" and index else []
    return features + [f"pos={pos[index]}"] if model == "ner" else features


def make_weights():
    """Generate weights of -1, 0 and 1 to force frequent ties, including for features a model must ignore."""
    sentences = [tokens for text in TEXTS for tokens in tokenize_text(text)]
    names = {
        name
        for tokens in sentences
        for i in range(len(tokens))
        for name in features_of(tokens, i, "ner_nopos")
    }
    names |= {f"pos={tag}" for tag in TAGS["pos"]} | {
        f"from={tag}" for tag in ["<s>", *TAGS["ner"], "B-X", "I-X"]
    }
    keys = [
        (model, name, tag)
        for model, tags in TAGS.items()
        for name in sorted(names)
        for tag in tags
    ]
    return {key: RNG.choice([-1, 1]) for key in keys if RNG.random() < 0.4}


WEIGHTS = make_weights()


def brute_force_best_tags(tokens, model):
    """Return the highest-scoring tag sequence by exhaustive search; ties go to the lexicographically smallest."""
    pos = brute_force_best_tags(tokens, "pos") if model == "ner" else None
    features = [features_of(tokens, index, model, pos) for index in range(len(tokens))]
    scores = [
        {
            tag: sum(WEIGHTS.get((model, name, tag), 0) for name in names)
            for tag in TAGS[model]
        }
        for names in features
    ]

    def score_sequence(tags):
        transition_score = sum(
            WEIGHTS.get((model, f"from={prev_tag}", tag), 0)
            for prev_tag, tag in zip(["<s>", *tags], tags)
        )
        return sum(score[tag] for score, tag in zip(scores, tags)) + (
            transition_score if model != "pos" else 0
        )

    return list(
        max(itertools.product(TAGS[model], repeat=len(tokens)), key=score_sequence)
    )


def collect_results(annotated):
    return collect_rows(results_as_strings(annotated))


def make_documents_df(spark, texts):
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


@pytest.fixture
def documents(spark):
    return make_documents_df(spark, TEXTS)


@pytest.fixture
def models(spark):
    tables = [
        SENTIMENT.items(),
        [(*key, weight) for key, weight in WEIGHTS.items()],
        VECTORS.items(),
    ]
    return Models(
        *(
            create_df(spark, SCHEMAS[name], table)
            for name, table in zip(Models._fields, tables)
        )
    )


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request, configure):
    if request.param == "joined":
        configure(BROADCAST_BYTES, 0)
        configure(ROWS_PER_TASK, 20)


def test_sentences_and_tokens_match_reference(documents):
    sentences = [
        (doc_id, i, sentence)
        for doc_id, text in enumerate(TEXTS)
        for i, sentence in enumerate(split_sentences(text))
    ]
    assert_rows_equal(
        segments.sentence_table(segments.with_sentences(documents)), sentences
    )
    tokens = [
        (doc_id, i, *token)
        for doc_id, i, sentence in sentences
        for token in enumerate(regex.findall(TOKEN, sentence))
    ]
    tokens_df = segments.token_table(segments.with_tokens(documents))
    assert_rows_equal(tokens_df, tokens)
    normalized = [(*row, regex.sub(r"\P{L}", "", row[-1]).lower()) for row in tokens]
    assert_rows_equal(
        segments.normalize_tokens(tokens_df, lowercase=True),
        [row for row in normalized if row[-1]],
    )


def test_tokenizer_does_not_split_on_inner_apostrophes_or_single_hyphens(spark):
    tokenized = segments.with_tokens(
        make_documents_df(spark, ["O'Neil’s well-known a--b 'x'. \t"])
    )
    assert tokenized.first().tokens == [
        ["O'Neil’s", "well-known", "a", "-", "-", "b", "'", "x", "'", "."],
        [],
    ]


def test_document_and_sentence_sentiment_match_reference(documents, models):
    expected = [
        (doc_id, *compute_expected_sentiment(text)) for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows_equal(
        sentiment.document_sentiment(documents, models.sentiment_weights), expected
    )
    expected = [
        (doc_id, i, *compute_expected_sentiment(sentence)[1:])
        for doc_id, text in enumerate(TEXTS)
        for i, sentence in enumerate(split_sentences(text))
    ]
    assert_rows_equal(
        sentiment.sentence_sentiment(documents, models.sentiment_weights), expected
    )


def test_annotations_match_brute_force(documents, models, either_way):
    expected = []
    for doc_id, text in enumerate(TEXTS):
        sentences = tokenize_text(text)
        ner = [brute_force_best_tags(tokens, "ner") for tokens in sentences]
        entities = [
            " ".join(words[start : end + 1])
            for words, tags in zip(sentences, ner)
            for start, end, _ in extract_mentions(tags)
        ]
        pos = [
            tag for tokens in sentences for tag in brute_force_best_tags(tokens, "pos")
        ]
        expected.append(
            (
                doc_id,
                list(filter(None, compute_expected_sentiment(text)[2:])),
                ner,
                entities,
                pos,
            )
        )
    annotated = annotate(documents, models, [POS_TAGGER, NER_TAGGER, MENTION_TAGGER])
    assert_rows_equal(
        annotated.select(
            "doc_id", "sentiment_result", "ner", "entities_result", "pos_result"
        ),
        expected,
    )


def test_sentence_annotations_match_brute_force(documents, models, either_way):
    expected = [
        (
            doc_id,
            ";".join(
                filter(
                    None,
                    (
                        compute_expected_sentiment(sentence)[2]
                        for sentence in split_sentences(text)
                    ),
                )
            ),
            ";".join(
                tag
                for tokens in tokenize_text(text)
                for tag in brute_force_best_tags(tokens, "ner_nopos")
            ),
            ";".join(
                tag
                for tokens in tokenize_text(text)
                for tag in brute_force_best_tags(tokens, "pos")
            ),
        )
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows_equal(
        results_as_strings(annotate_sentences(documents, models)), expected
    )


def test_training_features_match_inference_features(documents):
    sentences = segments.explode_sentences(segments.with_tokens(documents), "tokens")
    features_df = extract_features(
        sentences.selectExpr("*", "tokens AS pos", "tokens AS label"), NER_TAGGER
    )
    expected = [
        (doc_id, sent_idx, token_idx, name)
        for doc_id, text in enumerate(TEXTS)
        for sent_idx, tokens in enumerate(tokenize_text(text))
        for token_idx, prev_tag in enumerate(["<s>", *tokens][:-1])
        for name in [*features_of(tokens, token_idx, "ner", tokens), f"from={prev_tag}"]
        if not name.startswith("vec=")
    ]
    assert_rows_equal(features_df.select(*segments.TOKEN_KEY, "feature"), expected)


def test_tags_are_invariant_to_weight_scaling(documents, models):
    scaled = models._replace(
        tag_weights=models.tag_weights.withColumn(
            "weight", models.tag_weights.weight * 10**12
        )
    )
    assert collect_results(annotate(documents, scaled)) == collect_results(
        annotate(documents, models)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["\t"]])
def test_annotate_preserves_documents_without_tokens(spark, models, texts, either_way):
    annotated = results_as_strings(annotate(make_documents_df(spark, texts), models))
    assert collect_rows(annotated) == [
        (doc_id, "", "", "") for doc_id in range(len(texts))
    ]


def test_last_token_determines_first_tag_in_very_long_sentence(spark):
    weights = [
        ("bias", "O", 1),
        ("word=end", "I-X", 10**6),
        ("from=O", "I-X", -(10**7)),
    ]
    tag_weights = create_df(
        spark, SCHEMAS["tag_weights"], [("ner_nopos", *row) for row in weights]
    )
    text = "a-" * 20_000 + "a " + "word " * 20_000 + "end"
    chunker = NER_TAGGER_WITHOUT_POS._replace(layer="mentions", chunked=True)
    tagged = with_tags(
        segments.with_tokens(make_documents_df(spark, [text])), [chunker], tag_weights
    )
    assert collect_rows(mention_table(tagged)) == [(0, 0, 0, 20_001, "X", text)]


def test_missing_model_error_includes_model_name(documents, models):
    with pytest.raises(ValueError, match="no model 'pos'"):
        annotate(
            documents,
            models._replace(tag_weights=models.tag_weights.filter("model != 'pos'")),
        )


def test_mentions_match_reference_for_all_short_tag_sequences(spark):
    sequences = list(itertools.product(["O", "B-X", "I-X", "I-Y", "i-X"], repeat=4))
    schema = "doc_id bigint, tokens array<array<string>>, ner array<array<string>>"
    tagged = create_df(
        spark,
        schema,
        [
            (doc_id, [[], list("abcd")], [[], list(tags)])
            for doc_id, tags in enumerate(sequences)
        ],
    )
    expected = [
        (doc_id, 1, start, end, label, " ".join("abcd"[start : end + 1]))
        for doc_id, tags in enumerate(sequences)
        for start, end, label in extract_mentions(tags)
    ]
    assert_rows_equal(mention_table(with_mentions(tagged)), expected)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_spelling_corrections_match_brute_force(spark, max_edits, either_way):
    rng = random.Random(5)
    dictionary = {
        "".join(rng.choices("abé𐐨", k=rng.randint(1, 4))): rng.randint(1, 3)
        for _ in range(25)
    }
    words = [
        "".join(rng.choices("abAé𐐨c", k=rng.randint(1, 6))) for _ in range(300)
    ] + ["a1", "a'b", "b" * 5000]

    def correct_token(token):
        edits, _, best_match = min(
            (edit_distance(token.lower(), word), -freq, word)
            for word, freq in dictionary.items()
        )
        return best_match if token.isalpha() and 0 < edits <= max_edits else token

    tokenized = segments.with_tokens(make_documents_df(spark, [" ".join(words), None]))
    dictionary_df = create_df(spark, SCHEMAS["spelling_words"], dictionary.items())
    expected = [
        (0, 0, index, word, correct_token(word)) for index, word in enumerate(words)
    ]
    assert_rows_equal(
        correct_spelling(segments.token_table(tokenized), dictionary_df, max_edits),
        expected,
    )
    corrected = with_corrections(tokenized, dictionary_df, max_edits).select(
        "doc_id", "tokens"
    )
    assert collect_rows(corrected) == [(0, [[row[-1] for row in expected]]), (1, [])]


def test_broadcastable_corrections_are_applied_without_shuffle(
    spark, configure, capsys
):
    configure(Setting("spark.sql.autoBroadcastJoinThreshold", 0), -1)
    tokenized = segments.with_tokens(make_documents_df(spark, ["A god bok"]))
    corrected = with_corrections(
        tokenized,
        create_df(spark, SCHEMAS["spelling_words"], [("good", 1), ("book", 1)]),
    )
    assert not any(
        node in get_physical_plan(corrected, capsys) for node in ("Join", "Exchange")
    )
    assert corrected.first().tokens == [["A", "good", "book"]]


def test_sentiment_implementations_agree_on_unicode_letters(spark, models, either_way):
    # Libraries disagree on whether recently added Unicode characters are letters.
    documents = make_documents_df(spark, ["\ua7c0", "\u0870", "\U00031350", "ΟΔΟΣ İ"])
    expected = sentiment.document_sentiment(documents, models.sentiment_weights).select(
        "doc_id", "sentiment"
    )
    assert collect_rows(
        annotate(documents, models).selectExpr("doc_id", "get(sentiment_result, 0)")
    ) == collect_rows(expected)


def test_vector_lookup_ignores_case_by_default_and_returns_zeros_for_oov(spark, models):
    tokens = segments.token_table(
        segments.with_tokens(make_documents_df(spark, ["ADA x X", "x"]))
    )
    embedded = (
        embed_tokens(tokens, models.word_vectors, dimensions=3)
        .select("token", "known", "vector")
        .distinct()
    )
    assert collect_rows(embedded) == [
        ("ADA", True, VECTORS["ada"]),
        ("X", False, [0.0] * 3),
        ("x", False, [0.0] * 3),
    ]
    assert (
        not embed_tokens(tokens, models.word_vectors, case_sensitive=True)
        .filter("known")
        .count()
    )
    assert collect_rows(find_oov_words(tokens, models.word_vectors)) == [
        ("x", 3, 2, 0.75)
    ]


def test_annotation_stages_run_in_ml_pipeline(documents, models):
    vectorizer = CountVectorizer(inputCol="pos_result", outputCol="counts")
    pipeline_model = Pipeline(
        stages=[*annotation_stages(models, "doc_id"), vectorizer]
    ).fit(documents)
    assert collect_results(pipeline_model.transform(documents)) == collect_results(
        annotate(documents, models)
    )
    assert sorted(pipeline_model.stages[-1].vocabulary) == TAGS["pos"]


def test_stored_annotations_round_trip_layers_and_reports(documents, models, output):
    computed = annotate(documents, models)
    stored = store_annotations(documents, models, output)
    for view in (
        segments.sentence_table,
        segments.token_table,
        mention_table,
        entity_comparison,
        pos_frequency,
    ):
        assert collect_rows(view(stored)) == collect_rows(view(computed)) != []


def test_finish_can_drop_layer_columns(documents, models):
    tagged = with_tags(
        segments.with_tokens(documents), [POS_TAGGER], models.tag_weights
    )
    assert finish(tagged, keep_layers=False).columns == ["doc_id", "text", "pos_result"]


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['nearsay'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(tag_layers, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )
