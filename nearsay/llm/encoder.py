"""A BPE tokenizer for Spark tasks that caches encoded words to avoid repeated calls to ``tokenizers``."""

import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from nearsay.llm.word_cache import WordCache, string_buffers

# A word of Latin-1 letters is a single pre-token, so it can go directly to the BPE model at a third of the cost.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PLAIN_CHARACTERS = " " + "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))

_SPACE, _NEWLINE = b" \n"

# Limits memory usage when encoding very large texts.
_WORD_BATCH_SIZE = 1 << 16

_PROBE_TEXT = (
    "It's  a test,\nwith 12 345 numbers... and  Ünïcode! \n\n end.\nÉté, à\nfin\n"
    + _PLAIN_CHARACTERS * 2
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_mark(character: str) -> bool:
    """Check for a combining mark, which Unicode normalisation may reorder or compose with an arbitrarily distant base."""
    return unicodedata.category(character).startswith("M")


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file and broadcast once.

    Truncation and padding are disabled, and no special tokens are added. The pre-tokenizer must split on spaces
    and punctuation and must not add a prefix. Other tokenizers are rejected because they cannot encode the parts
    of a text independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        # How far back truncating a text can shift a pre-token boundary, by splitting a special token or contraction.
        self.lookahead = (
            max((len(token.content) for token in added_tokens), default=0) + 4
        )
        self._space_endings = _space_endings()
        self._spellings = {
            ord(character): _as_model_input(tokenizer, character)
            for character in _PLAIN_CHARACTERS
        }
        # Workers reuse broadcast values across tasks, so the word cache stored in this one is reused too.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, {}, _token_strings(tokenizer, self.n_ids))
        )

        added_tokens_supported = all(
            not (t.lstrip or t.rstrip or t.single_word or set(t.content) & set(" ,.\n"))
            for t in added_tokens
        )
        probe_ids, _ = self._encode_words(
            self._cut(pa.array([_PROBE_TEXT]))[0].to_pylist()
        )
        is_splittable = probe_ids.tolist() == self.encode_whole(_PROBE_TEXT).ids
        if not (
            isinstance(tokenizer.model, models.BPE)
            and added_tokens_supported
            and is_splittable
        ):
            raise ValueError(
                f"{path} is not a BPE tokenizer whose words can be encoded apart"
            )

    def encode_whole(self, text: str):
        """Encode one text directly with the underlying tokenizer, including offsets."""
        return self._shared.value[0].encode(text, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, identical to the underlying tokenizer's output."""
        worker_state = self._shared.value[1]
        if "cache" not in worker_state:
            worker_state["cache"] = WordCache(self.n_ids)
        words, word_offsets = self._cut(texts)
        batches = (
            words.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
        )
        ids, counts = map(
            np.concatenate,
            zip(
                *(
                    worker_state["cache"].encode(batch, self._encode_words)
                    for batch in batches
                )
            ),
        )
        offsets = np.append(0, np.cumsum(counts))[word_offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens. Null and unknown ids are skipped."""
        tokenizer, _, token_strings = self._shared.value
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < self.n_ids)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(
            0, ends - np.searchsorted(np.flatnonzero(~is_valid), ends)
        ).astype(np.int32)
        if tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, token_strings.take(flat_ids[is_valid])
                ),
                " ",
            )
        sequences = np.split(flat_ids[is_valid], offsets[1:-1])
        return pa.array(
            [
                tokenizer.decode(seq.tolist(), skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no token can span. Return the words and the index of each text's first word.

        Splits occur before a space not preceded by whitespace, before a comma, period or newline that
        follows a letter, and between a single newline and a letter.
        """
        offsets, data = string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[2:] == _SPACE) + 2
        suffixes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
        is_boundary[
            spaces[
                (data[spaces - 1] > _SPACE)
                & ~np.isin(suffixes, self._space_endings, kind="table")
            ]
        ] = True
        is_letter = _is_plain_letter(data)
        is_boundary[1:-1] |= is_letter[:-1] & np.logical_or.reduce(
            [data[1:] == byte for byte in b",.\n"]
        )
        is_visible = (data[:-2] > _SPACE) & (data[:-2] < 0x7F) | is_letter[:-2]
        is_boundary[2:-1] |= is_visible & (data[1:-1] == _NEWLINE) & is_letter[2:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words, returning their concatenated token ids and the token count of each word."""
        tokenize = self._shared.value[0].model.tokenize
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if _PLAIN_WORD.fullmatch(word)
                else self.encode_whole(word).ids
            )
            for word in words
        ]
        return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(
            map(len, ids), np.int64
        )


def _is_plain_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes of plain-word letters. Excludes × and ÷, which share the lead byte 0xC3."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_two_byte_letter = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_two_byte_letter
    is_letter[1:] |= is_two_byte_letter
    return is_letter


def _as_model_input(tokenizer: Tokenizer, text: str) -> str:
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    parts = (
        tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if tokenizer.pre_tokenizer
        else [(text, None)]
    )
    return "".join(part for part, _ in parts)


def _space_endings() -> np.ndarray:
    """Return the last two UTF-8 bytes of each non-ASCII whitespace character. All are in the Basic Multilingual Plane."""
    characters = map(chr, range(0x80, 0x10000))
    return np.array(
        [int.from_bytes(c.encode()[-2:], "big") for c in characters if c.isspace()],
        np.uint16,
    )


def _token_strings(tokenizer: Tokenizer, vocab_size: int) -> pa.Array:
    return pa.array(
        [tokenizer.id_to_token(token_id) or "" for token_id in range(vocab_size)]
    )
