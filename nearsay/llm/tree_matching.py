"""Simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991).

Finds the maximum matching between two ordered trees that preserves labels, parents and sibling order.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np

_MAX_CACHE_ENTRIES = 20_000
_MAX_CACHED_SIZE = 512


class Node(NamedTuple):
    """A tree with ``size`` nodes, of which ``n_leaves`` are leaves. Equality is structural."""

    label: str
    size: int
    n_leaves: int
    children: tuple["Node", ...]

    @classmethod
    def of(cls, label: str, children: Sequence["Node"]) -> "Node":
        return cls(
            label,
            1 + sum(c.size for c in children),
            sum(c.n_leaves for c in children),
            tuple(children),
        )

    @classmethod
    def from_lists(cls, fields: list) -> "Node":
        """Deserialise a tree from its nested-list JSON representation."""
        return cls(*fields[:3], tuple(map(cls.from_lists, fields[3])))


LEAF = Node("#text", 1, 1, ())


class Matching(NamedTuple):
    """The number of matched nodes, and the matched leaves as pairs of leaf indices, one from each tree."""

    size: int
    leaves: tuple[tuple[int, int], ...]


class TreeMatcher:
    """Tree matcher that caches results per subtree pair, since pages of the same site repeat subtrees."""

    def __init__(self):
        self._known: dict[tuple[Node, Node], Matching] = {}

    def match(self, a: Node, b: Node) -> Matching:
        if a.label != b.label:
            return Matching(0, ())
        if (a, b) in self._known:
            return self._known[a, b]
        matching = self._match_children(a, b)
        if a.size + b.size <= _MAX_CACHED_SIZE:
            if len(self._known) >= _MAX_CACHE_ENTRIES:
                self._known.clear()
            self._known[a, b] = matching
        return matching

    def _match_children(self, a: Node, b: Node) -> Matching:
        if a == b:
            return Matching(a.size, tuple((leaf, leaf) for leaf in range(a.n_leaves)))
        offsets_a, offsets_b = (
            list(accumulate((c.n_leaves for c in n.children), initial=0))
            for n in (a, b)
        )
        # Matching identical subtrees is always optimal, so the common prefix of siblings needs no DP table.
        pairs = []
        for i, (x, y) in enumerate(zip(a.children, b.children)):
            if x != y:
                break
            pairs.append((i, i, self.match(x, y)))
        n = len(pairs)
        pairs += [
            (n + i, n + j, submatch)
            for i, j, submatch in self._align(a.children[n:], b.children[n:])
        ]
        leaves = (
            (offsets_a[i] + x, offsets_b[j] + y)
            for i, j, submatch in pairs
            for x, y in submatch.leaves
        )
        return Matching(
            1 + sum(submatch.size for _, _, submatch in pairs), tuple(leaves)
        )

    def _align(self, a: Sequence[Node], b: Sequence[Node]) -> list[tuple]:
        """Return the optimal order-preserving sibling pairs with their matchings, preferring earlier pairs on ties."""
        if not a or not b:
            return []
        (subtrees_a, codes_a), (subtrees_b, codes_b) = _distinct_subtrees(
            a
        ), _distinct_subtrees(b)
        sizes = np.zeros((len(subtrees_a), len(subtrees_b)), np.int32)
        large_matches = {}
        for row, x in enumerate(subtrees_a):
            for column, y in enumerate(subtrees_b):
                if x.label == y.label:
                    submatch = self.match(x, y)
                    sizes[row, column] = submatch.size
                    if x.size + y.size > _MAX_CACHED_SIZE:
                        large_matches[row, column] = submatch
        pairs, j = [], 0
        for i, (dp_row, next_row) in enumerate(
            pairwise(
                _iter_dp_rows(lambda i: sizes[codes_a[i]][codes_b], len(a), len(b))
            )
        ):
            while dp_row[j]:
                code_pair = codes_a[i], codes_b[j]
                if sizes[code_pair] and dp_row[j] == next_row[j + 1] + sizes[code_pair]:
                    pairs.append(
                        (i, j, large_matches.get(code_pair) or self.match(a[i], b[j]))
                    )
                    j += 1
                    break
                if dp_row[j] == next_row[j]:
                    break
                j += 1
        return pairs


def _distinct_subtrees(siblings: Sequence[Node]) -> tuple[list[Node], np.ndarray]:
    """Dictionary-encode the siblings, returning the distinct subtrees and each sibling's index into them."""
    code_by_subtree = {}
    codes = [
        code_by_subtree.setdefault(sibling, len(code_by_subtree))
        for sibling in siblings
    ]
    return list(code_by_subtree), np.array(codes)


def _iter_dp_rows(
    get_scores: Callable[[int], np.ndarray], n_rows: int, n_columns: int
) -> Iterator[np.ndarray]:
    """Yield DP table rows 0 to ``n_rows``. Each cell holds the best total score from its row and column onwards.

    Each row is computed from the next. Only the row after each block is checkpointed, and the block is recomputed
    on demand, so memory grows with the square root of the row count.
    """

    def compute_row(next_row: np.ndarray, i: int) -> np.ndarray:
        row = next_row.copy()
        np.maximum(next_row[:-1], next_row[1:] + get_scores(i), out=row[:-1])
        return np.maximum.accumulate(row[::-1])[::-1]

    block_size = max(isqrt(n_rows), 64)
    last_row = np.zeros(n_columns + 1, np.int32)
    row, checkpoints = last_row, [last_row]
    for i in reversed(range(block_size, n_rows)):
        row = compute_row(row, i)
        if i % block_size == 0:
            checkpoints.append(row)
    for start in range(0, n_rows, block_size):
        _, *block = accumulate(
            reversed(range(start, min(start + block_size, n_rows))),
            compute_row,
            initial=checkpoints.pop(),
        )
        yield from reversed(block)
    yield last_row
