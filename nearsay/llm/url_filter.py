"""URL allow/block filtering using only built-in DataFrame functions.

Explicit rules take precedence. Unmatched URLs are classified by gradient-boosted trees using lexical features
(lengths, depth, digits, entropy, query parameters) and the block rate of other URLs with the same host suffixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.boosting import (
    MAX_BIN,
    BoostedTrees,
    BoostingParams,
    fit_boosted_trees,
)
from nearsay.llm.urls import extract_host, extract_path, extract_query
from nearsay.operators.joins import lookup_join
from nearsay.scratch import store

# Statistics are computed for host suffixes of one and two labels.
_SUFFIX_LABELS = (1, 2)

# Suffix statistics are out-of-fold, so a URL's own label does not leak into its features.
_FOLDS = 5

FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "n_parameters",
    "digit_percent",
    "host_digit_percent",
    "url_entropy",
    "host_entropy",
    *(
        f"suffix_{labels}_{statistic}"
        for labels in _SUFFIX_LABELS
        for statistic in ("blocked", "seen")
    ),
)


class UrlRule(NamedTuple):
    """An allow/block rule matching a lower-case ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and out-of-fold ``seen`` and ``blocked`` counts of labelled URLs per host ``suffix``."""

    trees: BoostedTrees
    suffixes: DataFrame


def fit_url_model(
    labelled_df: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, skipping rows with a null label."""
    train_df = store(
        labelled_df.filter("blocked IS NOT NULL").selectExpr("url", "blocked AS label")
    )
    suffixes = F.explode(F.array_distinct(F.array(*map(_host_suffix, _SUFFIX_LABELS))))
    out_of_fold = [F.col("fold") != fold for fold in range(_FOLDS)]
    suffix_stats_df = store(
        train_df.select("label", _fold().alias("fold"), suffixes.alias("suffix"))
        .groupBy("suffix")
        .agg(
            F.array(*map(F.count_if, out_of_fold)).alias("seen"),
            F.array(
                *(F.count_if(condition & F.col("label")) for condition in out_of_fold)
            ).alias("blocked"),
        )
    )
    return UrlModel(
        fit_boosted_trees(with_features(train_df, suffix_stats_df), FEATURES, params),
        suffix_stats_df,
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Derive a ``blocked`` label per ``url`` from the rules (null if none match), for use when no other labels exist."""
    return pages.select(
        "url", (_longest_matching_rule(rules)["verdict"] == "block").alias("blocked")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and predicted ``p_block``.

    The longest matching rule applies, with ties broken by rule order. If none match, the URL is blocked when
    ``p_block`` exceeds ``max_probability``. A ``url`` that is null, empty or missing ``://`` has an empty host and
    path and falls back to the model. URLs are never truncated, duplicate rows are preserved, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    rule = _longest_matching_rule(rules)
    p_block = model.trees.probability()
    return with_features(pages.select("page_id", "url"), model.suffixes).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(
            rule["verdict"],
            F.when(p_block > max_probability, "block").otherwise("allow"),
        ).alias("verdict"),
        p_block.alias("p_block"),
    )


def with_features(urls_df: DataFrame, suffix_stats_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the :data:`FEATURES` of ``url``, with each feature binned for the trees."""
    df = urls_df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    features = {
        "url_length": 12 * F.log2(F.length(url) + 1),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "n_parameters": F.regexp_count(extract_query("url"), F.lit("[^&;]+")),
        "digit_percent": _digit_percent(url),
        "host_digit_percent": _digit_percent(host),
        "url_entropy": 20 * _entropy(url),
        "host_entropy": 20 * _entropy(host),
    }
    for labels in _SUFFIX_LABELS:
        suffix_col, seen_col, blocked_col = (
            f"suffix_{labels}{part}" for part in ("", "_seen", "_blocked")
        )
        keyed_df = df.withColumn(suffix_col, _host_suffix(labels))
        df = lookup_join(
            keyed_df,
            suffix_stats_df.toDF(suffix_col, seen_col, blocked_col),
            [suffix_col],
            "left",
        ).drop(suffix_col)
        n_seen, n_blocked = (
            F.coalesce(F.col(name)[_fold()], F.lit(0))
            for name in (seen_col, blocked_col)
        )
        features |= {
            blocked_col: 20 * (n_blocked + 1) / (n_seen + 2),
            seen_col: F.log2(n_seen + 1),
        }
    return df.withColumns(
        {
            name: F.least(F.floor(value), F.lit(MAX_BIN))
            for name, value in features.items()
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``url``, or null if none match."""
    host = F.concat(F.lit("."), extract_host("url"))
    path = extract_path("url")
    rule_matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _host_suffix(labels: int) -> Column:
    return F.substring_index(extract_host("url"), ".", -labels)


def _fold() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(_FOLDS)).cast("int")


def _digit_percent(text: Column) -> Column:
    return (
        100.0
        * F.regexp_count(text, F.lit("[0-9]"))
        / F.greatest(F.length(text), F.lit(1))
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per code point from the run lengths of the sorted characters."""

    def find_run_ends(characters: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(characters))
        return F.filter(
            positions,
            lambda end: ~F.get(characters, end - 1).eqNullSafe(F.get(characters, end)),
        )

    def compute_entropy(ends: Column) -> Column:
        probs = F.transform(
            ends,
            lambda end, i: (end - F.nvl(F.get(ends, i - 1), F.lit(0)))
            / F.element_at(ends, -1),
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    # Wrap the value in a single-element array so it is evaluated once rather than at every reference.
    return F.transform(
        F.transform(F.array(F.sort_array(F.split(text, ""))), find_run_ends),
        compute_entropy,
    )[0]
