"""Train the entity tagging network.

Each training example is a context *window*: a token, its two neighbours and its label. Duplicate windows are merged
by summing their weights. A *block* stores many windows as indices into a shared matrix of token input features.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.frames import repartition_across_cores
from nearsay.operators.text.network import (
    WORD_AND_SUFFIX,
    EntityNetwork,
    input_size,
    unpack_layer_weights,
    with_outputs,
)
from nearsay.operators.text.segments import explode_sentences
from nearsay.scratch import materialize
from nearsay.shipping import register_pickle_by_value
from nearsay.training.descent import minimize
from nearsay.training.taggers import deduplicate_examples

register_pickle_by_value(__name__)

_WINDOW_POSITIONS = ("before", "after", "token")
_BLOCK_SCHEMA = (
    "tokens array<array<string>>, codes binary, labels binary, weights binary"
)

# As in Spark ML's MLP, the loss is averaged over groups of this many tokens. A partition's last group may be smaller.
_GROUP_TOKENS = 128

_BATCHES_PER_BLOCK = 20
_WINDOW_BATCH_SIZE = 2048


def fit_network(
    documents: DataFrame,
    word_vectors: DataFrame,
    components: int = 16,
    hidden_units: int = 16,
    iterations: int = 40,
    seed: int = 1,
) -> EntityNetwork:
    """Train a network with one hidden layer on the ``label`` annotations of the deduplicated documents.

    Word vectors are first reduced to ``components`` dimensions with PCA. Training is full-batch. Up to
    rounding, the weights match those of Spark ML's multilayer perceptron trained on one feature row per token.
    """
    documents = materialize(deduplicate_examples(documents, "tokens", "label"))
    labels = documents.select(F.explode(F.flatten("label")).alias("tag"))
    tags = sorted(labels.agg(F.collect_set("tag")).first()[0])
    if not tags:
        raise ValueError("there are no tagged sentences to learn from")

    vectors = _reduce_word_vectors(word_vectors, components)
    layers = [input_size(components), hidden_units, len(tags)]
    blocks = _blocks(
        _build_context_windows(documents, tags), vectors, components
    ).persist(StorageLevel.MEMORY_AND_DISK)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = blocks.map(
            lambda block: _loss_sums(unpack_layer_weights(layers, weights), *block)
        ).sum()
        return sums[1] / sums[0], sums[2:] / sums[0]

    try:
        weights = minimize(
            compute_loss_and_gradient,
            _init_weights(documents.sparkSession, layers, seed),
            iterations,
        )
    finally:
        blocks.unpersist()
    return EntityNetwork(vectors, tags, layers, weights.tolist())


def _reduce_word_vectors(word_vectors: DataFrame, components: int) -> DataFrame:
    """Reduce word vectors with PCA, and add the mean vector for each word suffix."""
    full_vectors = word_vectors.select(
        "word", array_to_vector(F.col("vector")).alias("full")
    )
    projected_df = (
        PCA(k=components, inputCol="full", outputCol="short")
        .fit(full_vectors)
        .transform(full_vectors)
    )
    entries = projected_df.selectExpr(f"explode({WORD_AND_SUFFIX}) AS word", "short")
    mean = vector_to_array(Summarizer.mean(F.col("short")), "float32")
    return materialize(entries.groupBy("word").agg(mean.alias("vector")))


def _init_weights(spark: SparkSession, layers: list[int], seed: int) -> np.ndarray:
    """Return the random initial weights of an untrained Spark ML multilayer perceptron."""
    dummy_df = spark.range(1, numPartitions=1).select(
        "id", array_to_vector(F.lit([0.0] * layers[0])).alias("features")
    )
    model = MultilayerPerceptronClassifier(
        labelCol="id", layers=layers, maxIter=0, seed=seed
    ).fit(dummy_df)
    return model.weights.toArray()


def _build_context_windows(documents: DataFrame, tags: list[str]) -> DataFrame:
    """Return the distinct windows of the materialized documents, with loss ``weight`` summed over occurrences."""
    token_counts = documents.selectExpr(
        "spark_partition_id() AS part", "size(flatten(tokens)) AS n"
    )
    tokens = (
        explode_sentences(documents, "tokens", "label")
        .selectExpr("*", "posexplode(tokens) AS (tok_idx, token)")
        .selectExpr(
            "get(tokens, tok_idx - 1) AS before",
            "get(tokens, tok_idx + 1) AS after",
            "token",
            "label[tok_idx] AS tag",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() % shiftleft(1L, 33) AS place",
        )
        .join(
            F.broadcast(token_counts.groupBy("part").agg(F.expr("sum(n) AS n"))), "part"
        )
    )
    weight = F.expr(
        f"sum(1 / least({_GROUP_TOKENS}, n - place + place % {_GROUP_TOKENS})) AS weight"
    )
    label = (F.array_position(F.lit(tags), F.col("tag")) - 1).cast("int").alias("label")
    return (
        tokens.groupBy(*_WINDOW_POSITIONS, "tag")
        .agg(weight)
        .select(*_WINDOW_POSITIONS, label, "weight")
    )


def _blocks(windows: DataFrame, vectors: DataFrame, components: int) -> RDD:
    """Pack the windows into an RDD of blocks, each a tuple of arguments for :func:`_loss_sums`."""

    def serialize_inputs(inputs: np.ndarray) -> pa.Array:
        return pa.array(map(np.ndarray.tobytes, inputs.astype(np.float32)), pa.binary())

    packed_df = materialize(
        windows.mapInArrow(_pack_blocks, _BLOCK_SCHEMA).withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
    )
    features_df = with_outputs(
        packed_df, vectors, components, "inputs", "binary", serialize_inputs
    )
    blocks = features_df.selectExpr(
        "flatten(inputs) AS inputs", "codes", "labels", "weights"
    )
    return repartition_across_cores(blocks).rdd.map(_unpack_block)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as a document with one sentence per distinct token. Code -1 is sentence padding."""
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        windows = pa.Table.from_batches(block_batches)
        tokens = pa.concat_arrays(
            [windows[position].combine_chunks() for position in _WINDOW_POSITIONS]
        ).dictionary_encode()
        arrays = {
            "codes": tokens.indices.fill_null(-1),
            "labels": windows["label"],
            "weights": windows["weight"],
        }
        block = {name: values.to_numpy().tobytes() for name, values in arrays.items()}
        yield pa.RecordBatch.from_pylist(
            [{"tokens": [[token] for token in tokens.dictionary.to_pylist()], **block}]
        )


def _unpack_block(block: Row) -> tuple[np.ndarray, ...]:
    """Return a block's suffix and word features (padding row last), codes per window position, labels and weights."""
    inputs = np.frombuffer(b"".join(block.inputs), np.float32).reshape(
        len(block.inputs), -1
    )
    # Each sentence has a single token, so the features of both neighbours are padding.
    padding, token_features = np.hsplit(inputs, 2)
    codes = np.frombuffer(block.codes, np.int32).reshape(len(_WINDOW_POSITIONS), -1)
    return (
        np.vstack([token_features, padding[0]]),
        codes,
        np.frombuffer(block.labels, np.int32),
        np.frombuffer(block.weights),
    )


def _loss_sums(
    steps: list[tuple],
    inputs: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a block's total weight, weighted cross-entropy loss and gradient as one flat array.

    The first layer is linear in each window position, so it is applied only once per distinct token.
    """
    (w1, b1), (w2, b2) = steps
    token_features = inputs.astype(np.float64)
    _, word_features = np.hsplit(token_features, 2)
    tables = (word_features, word_features, token_features)
    matrices = np.split(w1, [word_features.shape[1], 2 * word_features.shape[1]])
    projections = [table @ matrix for table, matrix in zip(tables, matrices)]

    loss = 0
    grad_w2 = np.zeros_like(w2)
    grad_b2 = np.zeros_like(b2)
    hidden_deltas = np.empty((len(b1), len(labels)))
    for start in range(0, len(labels), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        preactivation = sum(
            (
                proj.take(indices[batch], axis=0)
                for proj, indices in zip(projections, codes)
            ),
            b1,
        )
        hidden = (1 + np.tanh(preactivation / 2)) / 2
        logits = w2.T @ hidden.T + b2[:, None]
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        target_index = (labels[batch], np.arange(len(hidden)))
        sum_exp = exp_logits.sum(axis=0)
        loss += weights[batch] @ (np.log(sum_exp) - logits[target_index])

        output_deltas = exp_logits * (weights[batch] / sum_exp)
        output_deltas[target_index] -= weights[batch]
        grad_w2 += (output_deltas @ hidden).T
        grad_b2 += output_deltas.sum(axis=1)
        hidden_deltas[:, batch] = (w2 @ output_deltas) * (hidden * (1 - hidden)).T

    grad_w1 = []
    for table, indices in zip(tables, codes.astype(np.intp) % len(token_features)):
        token_deltas = np.array(
            [
                np.bincount(indices, deltas, len(token_features))
                for deltas in hidden_deltas
            ]
        )
        grad_w1.append((token_deltas @ table).T)
    parts = weights.sum(), loss, *grad_w1, hidden_deltas.sum(axis=1), grad_w2, grad_b2
    return np.concatenate(parts, axis=None)
