"""Gradient-boosted decision trees with logistic loss, trained with DataFrame aggregations and scored in SQL.

Features are small integers, so each value is a histogram bin. One aggregation per tree level sums the
gradients by node, feature and bin, and only those sums are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.scratch import store

MAX_BIN = 255

# Gradients are summed in fixed point at this resolution, so the trees do not depend on row order.
_UNIT = 1e-6

# Maps each feature to its (bin, gradient sum, hessian sum) entries.
_Histogram = dict[str, list[tuple[int, float, float]]]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: up to ``n_trees`` of ``depth`` levels, where each split reduces loss by at least ``min_gain``."""

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.6
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n routes values <= its threshold to node 2n, and the rest to 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, node: int = 1, numbers: bool = False) -> str:
        """Return a SQL expression for a row's leaf value, or for its leaf's node id if ``numbers`` is true."""
        if node not in self.splits:
            return str(node) if numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold}, {self.sql(2 * node, numbers)}, {self.sql(2 * node + 1, numbers)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts log-odds as ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        margin = " + ".join([f"{self.bias!r}D", *(tree.sql() for tree in self.trees)])
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label`` from ``features`` with values between 0 and :data:`MAX_BIN`.

    Trains on all rows with a non-null label. If there are none, the model always predicts 0.5.
    """
    grouped = examples.filter("label IS NOT NULL").groupBy(*features)
    label_counts = store(
        grouped.agg(F.count("*").alias("n"), F.count_if("label").alias("n_true"))
    )
    n, n_true = label_counts.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(n_true), 0)"
    ).first()
    model = BoostedTrees(math.log((n_true + 1) / (n - n_true + 1)))
    for _ in range(params.n_trees):
        tree = _grow_tree(
            label_counts.withColumn("p", model.probability()), features, params
        )
        if not tree.splits:
            break
        model = BoostedTrees(model.bias, (*model.trees, tree))
    return model


def _grow_tree(
    label_counts: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**params.depth:
        histograms = _build_histograms(label_counts, features, tree, frontier)
        frontier = []
        for node, histogram in histograms.items():
            best_split = max(
                _candidate_splits(histogram, params.l2),
                key=lambda split: split[0],
                default=None,
            )
            if best_split and best_split[0] >= params.min_gain:
                _, tree.splits[node], newton_steps = best_split
                children = [2 * node, 2 * node + 1]
                tree.values.update(
                    zip(
                        children, (params.learning_rate * step for step in newton_steps)
                    )
                )
                frontier += children
    return tree


def _build_histograms(
    label_counts: DataFrame, features: Sequence[str], tree: Tree, nodes: list[int]
) -> dict[int, _Histogram]:
    bin_sums = (
        label_counts.select(
            F.expr(tree.sql(numbers=True)).alias("node"),
            F.expr(f"bigint((n * p - n_true) / {_UNIT}D) AS slope"),
            F.expr(f"bigint(n * p * (1 - p) / {_UNIT}D) AS curvature"),
            F.array(*features).alias("levels"),
        )
        .filter(F.col("node").isin(nodes))
        .selectExpr(
            "node", "slope", "curvature", "posexplode(levels) AS (feature, level)"
        )
        .groupBy("node", "feature", "level")
        .sum("slope", "curvature")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_index, bin_value, grad, hess in sorted(bin_sums.collect()):
        histograms[node][features[feature_index]].append(
            (bin_value, grad * _UNIT, hess * _UNIT)
        )
    return histograms


def _candidate_splits(
    histogram: _Histogram, l2: float
) -> Iterator[tuple[float, tuple[str, int], list[float]]]:
    """Yield the gain, ``(feature, threshold)`` and left and right Newton steps for every candidate split."""
    for feature, bins in histogram.items():
        total_grad, total_hess = (
            sum(entry[index] for entry in bins) for index in (1, 2)
        )
        left_grad = left_hess = 0.0
        for threshold, bin_grad, bin_hess in bins[:-1]:
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            child_sums = [
                (left_grad, left_hess),
                (total_grad - left_grad, total_hess - left_hess),
            ]
            gain = (
                sum(g * g / (h + l2) for g, h in child_sums)
                - total_grad * total_grad / (total_hess + l2)
            ) / 2
            yield gain, (feature, threshold), [-g / (h + l2) for g, h in child_sums]
