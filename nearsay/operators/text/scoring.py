"""Vectorized scoring of Arrow batches within a task.

Spark has no Viterbi decoder, and its generated code for per-tag sums grows too large for the JVM
to compile. Weights are integers, so scores do not depend on summation order.
"""

import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsay.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

START, END = "<s>", "</s>"

# Token shape for each Unicode category; all other categories map to "punct".
_SHAPE_BY_UNICODE_CATEGORY = {
    "Lu": "cap",
    "Ll": "lower",
    "Lt": "lower",
    "Lm": "lower",
    "Lo": "lower",
    "Nd": "digit",
}

# Number of tokens scored at a time, chosen to keep the scores in the CPU cache.
_MAX_BATCH_TOKENS = 8192


def build_dense_models(
    specs: list[dict], weights: pa.Table, signs: pa.Table | None = None
) -> list[dict]:
    """Add a feature-by-tag weight ``matrix`` to each spec. The last row is used for unknown features.

    ``signs`` flags the ``positive`` components of the vector of each ``word``. Their weights depend
    only on the word, so they are added to the weights of its word feature.
    """
    models = []
    for spec in specs:
        model_weights = weights.filter(pc.equal(weights["model"], spec["model"]))
        features, tag_indices = _to_string_list(model_weights["feature"]), pc.index_in(
            model_weights["tag"], pa.array(spec["tags"])
        )
        word_features = (
            [f"word={word}" for word in _to_string_list(signs["word"])]
            if signs and spec["sequence"]
            else []
        )
        feature_index = {
            feature: row
            for row, feature in enumerate(dict.fromkeys(word_features + features))
        }
        matrix = np.zeros((len(feature_index) + 1, len(spec["tags"])), np.int64)
        matrix[[feature_index[feature] for feature in features], tag_indices] = (
            model_weights["weight"]
        )
        if word_features:
            is_positive = (
                pc.list_flatten(signs["positive"])
                .to_numpy()
                .reshape(len(word_features), -1)
            )
            matrix[: len(word_features)] += (
                is_positive
                @ matrix[
                    [
                        feature_index.get(f"vec={i}", -1)
                        for i in range(is_positive.shape[1])
                    ]
                ]
            )
        # A token's score has fewer than 16 terms, so small weights can be summed in int32 without overflow.
        models.append(
            spec
            | {
                "rows": feature_index,
                "matrix": (
                    matrix.astype(np.int32) if abs(matrix).max() < 2**27 else matrix
                ),
            }
        )
    return models


def tag_layers(
    models: list[dict],
    wanted: list[dict],
    tokens: pa.Array,
    pos: pa.Array | None = None,
) -> dict:
    """Apply the models in order and return the ``wanted`` tag or mention layers, keyed by layer name."""
    batch = TokenBatch(tokens)
    tags = {} if pos is None else {"pos": pos.flatten().flatten().dictionary_encode()}
    for model in models:
        tags[model["model"]] = batch.tag(
            model, tags["pos"] if model["uses_pos"] else None
        )
    return {
        tagger["layer"]: (batch.as_mentions if tagger["chunked"] else batch.as_layer)(
            tags[tagger["model"]]
        )
        for tagger in wanted
    }


def get_token_shapes(tokens: pa.Array) -> list[str]:
    """Classify each token as ``cap``, ``lower``, ``digit`` or ``punct`` by its first character."""
    return [
        _SHAPE_BY_UNICODE_CATEGORY.get(
            token and unicodedata.category(token[0]), "punct"
        )
        for token in _to_string_list(tokens)
    ]


def sum_word_weights(passages: pa.ListArray, weights: dict[str, int]) -> pa.ListArray:
    """Sum the weights of the distinct words in each space-delimited passage; null for a passage with no words."""
    split_passages = pc.split_pattern(passages.flatten(), " ")
    encoded = split_passages.flatten().dictionary_encode()
    passage_ids = pc.list_parent_indices(split_passages).to_numpy()
    words = _to_string_list(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    totals = np.zeros(len(split_passages), np.int64)
    word_weights = np.array(
        [word and weights.get(word) or 0 for word in words], np.int64
    )
    pair_passage_ids, pair_codes = np.divmod(
        pc.unique(
            (passage_ids * len(words) + codes)[word_weights[codes] != 0]
        ).to_numpy(),
        len(words),
    )
    np.add.at(totals, pair_passage_ids, word_weights[pair_codes])
    is_word = np.array(list(map(bool, words)), bool)[codes]
    return _nest_like(
        passages,
        pa.array(
            totals, mask=np.bincount(passage_ids[is_word], minlength=len(totals)) == 0
        ),
    )


def nest_like_layer(layer: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Nest flat per-token values by sentence and document to match ``layer``."""
    return _nest_like(layer, _nest_like(layer.flatten(), values))


class TokenBatch:
    """A dictionary-encoded token layer. Text-dependent features are computed once per distinct token."""

    def __init__(self, layer: pa.ListArray):
        self._layer = layer
        self._sentences = layer.flatten()
        self._lengths = self._sentences.value_lengths().to_numpy()
        self._sentence, self._position = _parent_indices(self._lengths), _concat_ranges(
            np.zeros_like(self._lengths), self._lengths
        )
        encoded = self._sentences.flatten().dictionary_encode()
        self._distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

    def tag(
        self, model: dict, pos: pa.DictionaryArray | None = None
    ) -> pa.DictionaryArray:
        """Predict each token's tag, by Viterbi decoding for sequence models and per-token argmax otherwise."""
        terms = self._terms(model, pos)
        transitions = _lookup_weights(model, "from=", [*model["tags"], START])
        tag_ids = np.empty(len(self._codes), np.int32)
        for token_indices, lengths in _iter_sentence_batches(self._lengths):
            scores = np.zeros(
                (len(token_indices), len(model["tags"])), model["matrix"].dtype
            )
            for weights, rows in terms:
                scores += weights.take(rows[token_indices], axis=0)
            tag_ids[token_indices] = (
                viterbi_decode(scores, lengths, transitions)
                if model["sequence"]
                else scores.argmax(axis=1)
            )
        return pa.DictionaryArray.from_arrays(tag_ids, model["tags"])

    def as_layer(self, tags: pa.DictionaryArray) -> pa.ListArray:
        """Return one tag per token, nested by sentence and document."""
        return nest_like_layer(self._layer, tags.dictionary_decode())

    def as_mentions(self, tags: pa.DictionaryArray) -> pa.ListArray:
        """Extract mentions as ``functions.text.mentions_of`` does, without sending every tag back to the JVM."""
        tag_names = _to_string_list(tags.dictionary)
        tag_ids = tags.indices.to_numpy()
        is_continuation = np.array(
            [
                [tag == f"I-{prev_tag[2:]}" for tag in tag_names]
                for prev_tag in tag_names
            ]
        )
        entity_indices = np.flatnonzero(
            np.array([name[:2] in ("B-", "I-") for name in tag_names])[tag_ids]
        )
        is_adjacent = (np.diff(entity_indices, prepend=-2) == 1) & (
            self._position[entity_indices] > 0
        )
        boundaries = np.append(
            np.flatnonzero(
                ~(
                    is_adjacent
                    & is_continuation[
                        tag_ids[entity_indices - 1], tag_ids[entity_indices]
                    ]
                )
            ),
            len(entity_indices),
        )
        starts = entity_indices[boundaries[:-1]]
        ends = entity_indices[boundaries[1:] - 1]
        fields = {
            "begin_idx": pa.array(self._position[starts], pa.int32()),
            "end_idx": pa.array(self._position[ends], pa.int32()),
            "label": pa.array([name[2:] for name in tag_names]).take(tag_ids[starts]),
            "entity": pc.binary_join(
                pa.ListArray.from_arrays(
                    boundaries, self._distinct.take(self._codes[entity_indices])
                ),
                " ",
            ),
        }
        offsets = np.searchsorted(
            self._sentence[starts], np.arange(len(self._lengths) + 1)
        )
        return _nest_like(
            self._layer,
            pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            ),
        )

    def _terms(
        self, model: dict, pos: pa.DictionaryArray | None
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the score terms as pairs of a weight matrix and each token's row index into it."""
        tokens = _to_string_list(self._distinct)
        words = [token.lower() for token in tokens]
        shapes = get_token_shapes(self._distinct)
        token_weights = (
            _lookup_weights(model, "", ["bias"])
            + _lookup_weights(model, "word=", words)
            + _lookup_weights(model, "shape=", shapes)
        )
        for suffix_length in (2, 3):
            token_weights += _lookup_weights(
                model, f"suf{suffix_length}=", [word[-suffix_length:] for word in words]
            )
        is_first = self._position == 0
        terms = [
            (token_weights, self._codes),
            (
                _lookup_weights(model, "prev=", [*words, START]),
                np.where(is_first, -1, np.roll(self._codes, 1)),
            ),
            (
                _lookup_weights(model, "next=", [*words, END]),
                np.where(np.roll(is_first, -1), -1, np.roll(self._codes, -1)),
            ),
        ]
        if model["sequence"]:
            midcap = (
                np.array([shape == "cap" for shape in shapes], np.int8)[self._codes]
                * ~is_first
            )
            terms.append(
                (_lookup_weights(model, "", ["midcap"]) * np.int8([[0], [1]]), midcap)
            )
        if pos is not None:
            terms.append(
                (
                    _lookup_weights(model, "pos=", _to_string_list(pos.dictionary)),
                    pos.indices.to_numpy(),
                )
            )
        return terms


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode concatenated sentences, vectorized by position. ``lengths`` must be in descending order.

    The last row of ``transitions`` holds the start-of-sentence weights. Scoring backwards and
    decoding forwards breaks ties in favour of the smaller tag at the first position that differs.
    """
    starts = np.cumsum(lengths) - lengths
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    indices_by_position = [
        starts[:count] + position for position, count in enumerate(active_counts)
    ]
    backward_scores = [
        scores.take(indices, axis=0).T.astype(np.int64, order="C")
        for indices in indices_by_position
    ]
    for current_scores, next_scores in zip(
        backward_scores[-2::-1], backward_scores[::-1]
    ):
        current_scores[:, : next_scores.shape[1]] += (
            transitions[:-1, :, None] + next_scores
        ).max(axis=1)
    path = np.empty(len(scores), np.int32)
    prev_tags = np.full(len(lengths), -1)
    for indices, totals in zip(indices_by_position, backward_scores):
        prev_tags = path[indices] = (
            transitions.take(prev_tags[: len(indices)], axis=0) + totals.T
        ).argmax(axis=1)
    return path


def _lookup_weights(model: dict, prefix: str, values: list[str]) -> np.ndarray:
    get_row_index = model["rows"].get
    return model["matrix"].take(
        np.array([get_row_index(prefix + value, -1) for value in values], np.intp),
        axis=0,
    )


def _iter_sentence_batches(
    lengths: np.ndarray,
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and sentence lengths in size-limited batches, longest sentences first."""
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(lengths) - lengths
    for batch in np.split(
        order,
        np.flatnonzero(np.diff(np.cumsum(lengths[order]) // _MAX_BATCH_TOKENS)) + 1,
    ):
        yield _concat_ranges(starts[batch], lengths[batch]), lengths[batch]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _nest_like(template: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into lists with the same lengths as those in ``template``."""
    return pa.ListArray.from_arrays(
        pc.subtract(template.offsets, template.offsets[0]), values
    )


def _to_string_list(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()
