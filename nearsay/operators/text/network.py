"""Named entity tagging with a feed-forward neural network over each token and its two neighbours.

The input features are the embeddings of those three words and of the token's suffix, each with a few flags.
Embeddings are case-insensitive, and for an out-of-vocabulary name only the suffix indicates the entity type.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators.joins import collect_if_small, lookup_join
from nearsay.operators.text.scoring import nest_like_layer
from nearsay.operators.text.segments import token_table
from nearsay.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Suffixes are stored in the vector table with a leading space, so they never collide with tokens.
_SUFFIX_LENGTH = 3
WORD_AND_SUFFIX = f"array(word, concat(' ', right(word, {_SUFFIX_LENGTH})))"

_PLACES, _FLAGS = 4, 4
_TOKEN_BATCH_SIZE = 8192


def input_size(vector_size: int) -> int:
    """Return the size of the input layer for word vectors of the given size."""
    return _PLACES * (vector_size + _FLAGS)


def unpack_layer_weights(
    layer_sizes: list[int], weights: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split flat weights into a weight matrix and a bias for each pair of consecutive layers."""
    layer_params = []
    for n_inputs, n_outputs in zip(layer_sizes, layer_sizes[1:]):
        matrix, bias, weights = np.split(
            weights, [n_inputs * n_outputs, (n_inputs + 1) * n_outputs]
        )
        layer_params.append((matrix.reshape(n_inputs, n_outputs), bias))
    return layer_params


@dataclass(frozen=True)
class EntityNetwork:
    """An NER model: reduced word ``vectors``, ``tags``, and ``layers`` and ``weights`` in Spark ML's layout."""

    vectors: DataFrame
    tags: list[str]
    layers: list[int]
    weights: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntityNetwork":
        """Load a network written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/vectors"),
            *spark.read.parquet(f"{path}/perceptron").first(),
        )

    def save(self, path: str) -> None:
        """Write the network to a new directory."""
        self.vectors.write.parquet(f"{path}/vectors")
        perceptron = pa.table(
            {"tags": [self.tags], "layers": [self.layers], "weights": [self.weights]}
        )
        self.vectors.sparkSession.createDataFrame(perceptron).write.parquet(
            f"{path}/perceptron"
        )

    def with_tags(self, documents: DataFrame) -> DataFrame:
        """Add the ``ner`` layer, predicted from the ``tokens`` layer."""
        tags = pa.array(self.tags)
        layer_params = unpack_layer_weights(self.layers, np.array(self.weights))

        def predict_tags(activations: np.ndarray) -> pa.Array:
            for matrix, bias in layer_params[:-1]:
                activations = (1 + np.tanh((activations @ matrix + bias) / 2)) / 2
            return tags.take(
                (activations @ layer_params[-1][0] + layer_params[-1][1]).argmax(axis=1)
            )

        return with_outputs(
            documents,
            self.vectors,
            self.layers[0] // _PLACES - _FLAGS,
            "ner",
            "string",
            predict_tags,
        )

    def tag(self, documents: DataFrame, *layers: str) -> DataFrame:
        """Return the token table with the given extra ``layers`` and each token's predicted tag as ``ner``."""
        return token_table(self.with_tags(documents), *layers, "ner")


def with_outputs(
    documents: DataFrame,
    vectors: DataFrame,
    vector_size: int,
    layer: str,
    data_type: str,
    output_fn: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Add ``layer`` by applying ``output_fn`` to each token's input features.

    The vectors are broadcast if small enough. Otherwise one join attaches to each document the vectors of its words.
    """
    words = F.transform(F.flatten("tokens"), lambda token: F.lower(token))
    collected = collect_if_small(vectors)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(collected)
    if collected is None:
        doc_words = documents.select(
            "doc_id", F.explode(F.array_distinct(words)).alias("word")
        )
        matched = lookup_join(
            doc_words.selectExpr("doc_id", f"explode({WORD_AND_SUFFIX}) AS word"),
            vectors,
            ["word"],
        )
        doc_vectors = matched.groupBy("doc_id").agg(
            F.collect_list(F.struct("word", "vector")).alias("_vectors")
        )
        documents = documents.join(doc_vectors, "doc_id", "left")

    @F.arrow_udf(f"array<array<{data_type}>>")
    def compute_outputs(*columns: pa.Array) -> pa.Array:
        tokens, lowercased, *joined_vectors = columns
        (vector_table,) = broadcast_vectors.value or [
            pa.Table.from_struct_array(column.flatten()) for column in joined_vectors
        ]
        return nest_like_layer(
            tokens,
            pa.concat_arrays(
                map(
                    output_fn,
                    _iter_input_batches(
                        tokens, lowercased.flatten(), vector_table, vector_size
                    ),
                )
            ),
        )

    input_cols = ["tokens", words] if collected else ["tokens", words, "_vectors"]
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return documents.withColumn(
        layer, compute_outputs.asNondeterministic()(*input_cols)
    ).drop("_vectors")


def _iter_input_batches(
    layer: pa.ListArray, lowercased: pa.Array, vector_table: pa.Table, vector_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of input features, one row per token. Each distinct token is looked up once."""
    tokens = layer.flatten().flatten().dictionary_encode()
    codes = tokens.indices.to_numpy()
    sample_indices = np.empty(len(tokens.dictionary), np.int64)
    sample_indices[codes] = np.arange(len(codes))
    words = lowercased.take(sample_indices)
    suffixes = pc.binary_join_element_wise(
        "", pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), " "
    )
    vectors = np.pad(
        pc.list_flatten(vector_table["vector"]).to_numpy().reshape(-1, vector_size),
        ((0, 1), (0, 0)),
    )

    def build_features(keys: pa.Array, surface_forms: pa.Array) -> np.ndarray:
        """Return one feature row per key, plus a final padding row for positions outside the sentence."""
        rows = pc.index_in(keys, vector_table["word"]).fill_null(-1).to_numpy()
        case_flags = pc.match_substring_regex(surface_forms, r"^\p{Lu}"), pc.equal(
            surface_forms, pc.utf8_upper(surface_forms)
        )
        features = np.pad(
            np.column_stack([vectors[rows], rows >= 0, *case_flags]), ((0, 1), (0, 1))
        )
        features[-1, -1] = 1
        return features

    word_features = build_features(words, tokens.dictionary)
    suffix_features = build_features(suffixes, suffixes)
    is_first = (
        np.diff(pc.list_parent_indices(layer.flatten()).to_numpy(), prepend=-1) != 0
    )
    prev_codes = np.where(is_first, -1, np.roll(codes, 1))
    next_codes = np.where(np.roll(is_first, -1), -1, np.roll(codes, -1))
    for batch in np.array_split(
        np.arange(len(codes)), len(codes) // _TOKEN_BATCH_SIZE + 1
    ):
        yield np.hstack(
            [
                word_features[prev_codes[batch]],
                word_features[next_codes[batch]],
                suffix_features[codes[batch]],
                word_features[codes[batch]],
            ]
        )
