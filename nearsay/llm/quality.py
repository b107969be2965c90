"""Text quality scoring with weak supervision: rules vote or abstain, and their accuracies are learnt without labels.

Each document has a latent good or bad label, and each rule has its own probability of voting correctly. Expectation-
maximisation estimates those probabilities from rule agreement across the corpus. Documents are then scored by
their posterior probability of being good, so a single incorrect vote does not cause a rejection.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.batches import unique_column_name, with_computed_columns
from nearsay.llm.words import TextSegments, hash_rows, split_lines, split_words
from nearsay.scratch import store

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as are be this by at from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de un une et en du est que qui dans pour pas par sur au avec
    el los las y del se por con no una su para es al lo
""".split()

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stop_words",
    "n_plain_words",
    "n_upper_words",
    "n_letterless_words",
    "n_letters",
    "n_sentence_ends",
    "n_stutters",
)

_PLAIN_WORD = r"""^[("'“‘«¿¡]?\pL[\pL\pM'’-]*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
_SENTENCE_END = r"""\pL[.!?][)"'”’»]?$"""

# The prior on each rule's accuracy is equivalent to 7 correct votes out of 10.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10

# Rules are less independent than the model assumes, so clip accuracies and the class prior to avoid overconfidence.
_MAX_ACCURACY = 0.98

_MAX_STEPS, _TOLERANCE = 500, 1e-9


class Rule(NamedTuple):
    """SQL predicates on the signals for voting good or bad. The rule abstains if neither matches."""

    good: str = "false"
    bad: str = "false"


RULES = {
    "symbols": Rule(bad="{n_symbols} > 0.1 * {n_words}"),
    "letters": Rule(
        good="{n_letters} >= 0.9 * {word_chars}", bad="{n_letters} < 0.8 * {word_chars}"
    ),
    "plain_words": Rule(
        good="{n_plain_words} >= 0.8 * {n_words}",
        bad="{n_plain_words} < 0.65 * {n_words}",
    ),
    "stop_words": Rule(
        good="{n_stop_words} >= 0.12 * {n_words}",
        bad="{n_stop_words} < 0.06 * {n_words} - 1",
    ),
    "sentences": Rule(
        good="{n_sentence_ends} >= 0.03 * {n_words}",
        bad="{n_sentence_ends} < 0.01 * {n_words} - 1",
    ),
    "word_length": Rule(
        bad="{word_chars} NOT BETWEEN 3 * {n_words} AND 10 * {n_words}"
    ),
    "letterless_words": Rule(bad="{n_letterless_words} > 0.2 * {n_words}"),
    "shouting": Rule(bad="{n_upper_words} > 0.4 * {n_words}"),
    "stutter": Rule(bad="{n_stutters} > 0.25 * {n_words}"),
    "repeated_lines": Rule(bad="{n_dup_lines} > 0.3 * {n_lines}"),
    "repeated_passages": Rule(bad="{n_repeat_words} > 0.2 * {n_words}"),
    "vocabulary": Rule(bad="{n_distinct_words} < 2 * sqrt({n_words})"),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the estimated accuracy of each rule."""

    prior: float
    accuracies: dict[str, float]

    def probability(self, signals_col: str) -> Column:
        """Return the posterior probability that a document is good, given the signals in ``signals_col``."""
        weighted_votes = (
            _rule_vote(RULES[name], signals_col) * _log_odds(accuracy)
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_log_odds(self.prior)))))


def assess_quality(documents: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Score each row's full ``text``, returning ``doc_id``, :data:`SIGNALS`, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in repeated 8-grams.
    These are always rejected; other texts are kept if ``p_good`` is at least ``min_probability``. A null or empty
    text has all signals 0, gets no votes and fails. Duplicate rows are counted and returned separately, other
    columns are ignored, and empty input produces empty output.
    """
    signals_df = store(
        with_signals(documents.select("doc_id", "text"), "signals", keep_text=False)
    )
    return signals_df.select(
        "doc_id",
        "signals.*",
        _fails_base_checks("signals").alias("base_failed"),
        fit_label_model(signals_df, "signals").probability("signals").alias("p_good"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def keep_good_documents(
    documents: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows kept by :func:`assess_quality`, with all columns. Scans the input twice and shuffles no text."""
    model = fit_label_model(
        with_signals(documents.select("text"), "signals", keep_text=False), "signals"
    )
    signals_col = unique_column_name(documents, "signals")
    is_good = ~_fails_base_checks(signals_col) & (
        model.probability(signals_col) >= min_probability
    )
    return with_signals(documents, signals_col).filter(is_good).drop(signals_col)


def with_signals(
    documents: DataFrame, output_col: str, keep_text: bool = True
) -> DataFrame:
    """Add the :data:`SIGNALS` of ``text`` as a single struct column."""
    fields = ", ".join(f"{signal}: bigint" for signal in SIGNALS)
    return with_computed_columns(
        documents,
        ["text"],
        f"{output_col} struct<{fields}>",
        lambda texts: [_compute_signals(texts)],
        keep_text,
    )


def fit_label_model(signals_df: DataFrame, signals_col: str) -> LabelModel:
    """Fit the model on all texts that contain words. Only counts per vote pattern are collected to the driver."""
    vote_pattern = F.array(*(_rule_vote(rule, signals_col) for rule in RULES.values()))
    pattern_counts = sorted(
        signals_df.filter(f"{signals_col}.n_words > 0")
        .groupBy(vote_pattern)
        .count()
        .collect()
    )
    votes = np.array([row[0] for row in pattern_counts], float).reshape(-1, len(RULES))
    prior, accuracies = estimate_accuracies(
        votes, np.array([row[1] for row in pattern_counts], float)
    )
    return LabelModel(prior, dict(zip(RULES, accuracies.tolist())))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the prior and rule accuracies by EM from vote patterns (values 1, 0 or -1) and their counts."""
    prior = 0.5
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (
            1
            + np.exp(-_log_odds(prior) - votes @ np.log(accuracies / (1 - accuracies)))
        )
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        smoothed_accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(smoothed_accuracies, 0.5, _MAX_ACCURACY)
        prior = float(
            np.clip(
                (counts @ p_good + 1) / (counts.sum() + 2),
                1 - _MAX_ACCURACY,
                _MAX_ACCURACY,
            )
        )
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return prior, accuracies


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _rule_vote(rule: Rule, signals_col: str) -> Column:
    fields = {signal: f"{signals_col}.{signal}" for signal in SIGNALS}
    vote_sql = f"CASE WHEN {signals_col}.n_words = 0 THEN 0 WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
    return F.expr(vote_sql.format(**fields))


def _fails_base_checks(signals_col: str) -> Column:
    n_words = F.col(signals_col)["n_words"]
    n_repeat_words = F.col(signals_col)["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    vocab = words.distinct
    letter_counts = pc.utf8_length(pc.replace_substring_regex(vocab, r"[^\pL\pM]+", ""))
    # Consecutive duplicate words should not count as evidence of prose.
    is_run_start = np.diff(words.owners << 32 | words.codes, prepend=-1) != 0
    deduped_words = words._replace(
        codes=words.codes[is_run_start], owners=words.owners[is_run_start]
    )
    values = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(vocab)),
        "n_symbols": words.total(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_dup_lines": lines.count() - _count_distinct(lines),
        "n_repeat_words": _count_repeated(words),
        "n_lines": lines.count(),
        "n_distinct_words": _count_distinct(words),
        "n_stop_words": deduped_words.total(pc.is_in(vocab, pa.array(STOP_WORDS))),
        "n_plain_words": deduped_words.total(
            pc.match_substring_regex(vocab, _PLAIN_WORD)
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(vocab)),
        "n_letterless_words": words.total(pc.equal(letter_counts, 0)),
        "n_letters": words.total(letter_counts),
        "n_sentence_ends": deduped_words.total(
            pc.match_substring_regex(vocab, _SENTENCE_END)
        ),
        "n_stutters": words.count(~is_run_start),
    }
    return pa.StructArray.from_arrays([values[signal] for signal in SIGNALS], SIGNALS)


def _count_distinct(segments: TextSegments) -> np.ndarray:
    sorted_keys = np.sort(segments.owners << 32 | segments.codes)
    return segments.count(np.diff(sorted_keys, prepend=-1) != 0)


def _count_repeated(words: TextSegments) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    n_windows = len(words.codes) - REPEAT_WINDOW + 1
    if n_windows < 2:
        return np.zeros(words.n_texts, np.int64)
    windows = sliding_window_view(words.codes.view(np.uint32), REPEAT_WINDOW)
    text_ids = words.owners[:n_windows]
    hashes = hash_rows(windows) + text_ids
    sorted_hashes = np.sort(hashes)
    is_candidate = np.zeros(8 * n_windows, bool)
    is_candidate[
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] % len(is_candidate)
    ] = True
    # Hashes are only a prefilter. Candidates are compared word by word to rule out collisions.
    starts = np.flatnonzero(
        is_candidate[hashes % len(is_candidate)]
        & (text_ids == words.owners[REPEAT_WINDOW - 1 :])
    )
    key_bytes = np.column_stack(
        [text_ids[starts].astype(np.uint32), windows[starts]]
    ).tobytes()
    keys = pa.Array.from_buffers(
        pa.binary(4 * REPEAT_WINDOW + 4), len(starts), [None, pa.py_buffer(key_bytes)]
    )
    key_ids = keys.dictionary_encode().indices.to_numpy()
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[
        starts[np.bincount(key_ids)[key_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return words.count(is_covered)
