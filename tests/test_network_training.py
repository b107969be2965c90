"""Tests comparing the NER network with Spark ML's multilayer perceptron. All sentences and vectors are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nearsay.operators.text.network import with_outputs
from nearsay.operators.text.segments import token_table
from nearsay.scratch import materialize
from nearsay.settings import BROADCAST_BYTES, Setting
from nearsay.sources.tables import SCHEMAS
from nearsay.training import network
from nearsay.training.descent import minimize
from nearsay.training.taggers import deduplicate_examples
from tests.helpers import create_df

RNG = random.Random(3)
WORDS = ["Ada", "ada", "ROME", "see", "the", "book", "Élan", ",", "Nevada", "unheard"]
TAGS = ["B-LOC", "B-PER", "O"]
VECTORS = [
    (word, [RNG.uniform(-1, 1) for _ in range(4)])
    for word in ("ada", "rome", "see", "the", "book", "élan")
]
SENTENCES = [
    (RNG.choices(WORDS, k=n), RNG.choices(TAGS, k=n))
    for n in RNG.choices(range(1, 9), k=400)
]


def make_documents_df(spark, sentences):
    schema = "doc_id bigint, tokens array<array<string>>, label array<array<string>>"
    return create_df(
        spark,
        schema,
        [(doc_id, [tokens], [tags]) for doc_id, (tokens, tags) in enumerate(sentences)],
    )


def fit_reference_weights(documents, model):
    def to_list_array(inputs):
        return pa.array(inputs.tolist(), pa.list_(pa.float32()))

    documents = materialize(deduplicate_examples(documents, "tokens", "label"))
    features_df = with_outputs(
        documents, model.vectors, 2, "inputs", "array<float>", to_list_array
    )
    examples = token_table(features_df, "inputs", "label").select(
        array_to_vector(F.col("inputs")).alias("features"),
        (F.array_position(F.lit(model.tags), F.col("label")) - 1).alias("label"),
    )
    return (
        MultilayerPerceptronClassifier(layers=model.layers, maxIter=15, seed=1)
        .fit(examples)
        .weights.toArray()
    )


def test_weights_match_spark_mlp_trained_on_all_tokens(spark, configure):
    documents = make_documents_df(spark, SENTENCES + SENTENCES[:9])
    vectors = create_df(spark, SCHEMAS["word_vectors"], VECTORS)
    model = network.fit_network(
        documents, vectors, components=2, hidden_units=5, iterations=15
    )
    expected = pytest.approx(fit_reference_weights(documents, model), abs=1e-7)
    assert model.weights == expected

    configure(BROADCAST_BYTES, 0)
    configure(Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000), 7)
    assert (
        network.fit_network(
            documents, vectors, components=2, hidden_units=5, iterations=15
        ).weights
        == expected
    )


def test_duplicate_context_windows_are_evaluated_once_per_iteration(spark, monkeypatch):
    windows_evaluated = spark.sparkContext.accumulator(0)
    original_loss_sums = network._loss_sums

    def spy_loss_sums(steps, inputs, codes, labels, weights):
        windows_evaluated.add(len(labels))
        return original_loss_sums(steps, inputs, codes, labels, weights)

    monkeypatch.setattr(network, "_loss_sums", spy_loss_sums)
    sentences = [
        (words, ["O"] * 8) for words in itertools.product(["see", "the"], repeat=8)
    ]
    vectors = create_df(spark, SCHEMAS["word_vectors"], VECTORS)
    network.fit_network(
        make_documents_df(spark, sentences), vectors, components=2, iterations=0
    )
    # The 2,048 tokens yield 16 distinct context windows: eight mid-sentence and four at each sentence boundary.
    assert windows_evaluated.value == 16


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.array([-1.2, 1.0]), 100) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_minimize_stops_when_no_step_reduces_loss():
    assert minimize(lambda point: (1.0, np.ones(2)), np.zeros(2), 100).tolist() == [
        0,
        0,
    ]
