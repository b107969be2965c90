"""Connected components by iterative graph contraction.

In each pass, every task contracts the components of its local edges to one node each. Local
components that share a node are linked in the next, smaller graph. Representatives are chosen by
a hash that is reseeded on each pass, so the number of passes is logarithmic in the graph size,
regardless of graph diameter or node numbering.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.joins import lookup_join
from nearsay.scratch import materialize
from nearsay.settings import ROWS_PER_TASK
from nearsay.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges``, given as two columns of the same type.

    Returns ``id``, ``component`` (the component's minimum id) and ``size`` for each node with an
    edge to another node.
    """
    roots = _find_roots(edges.toDF("a", "b").filter("a != b"))
    components = roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["root"]).select("id", "component", "size")


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, computed within one task. Node ids start at 0."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to a ``root`` that uniquely identifies its component."""
    rows_per_task = ROWS_PER_TASK.of(edges)
    node_type = edges.schema["a"].dataType.simpleString()
    parents_by_pass = []
    for seed in itertools.count():
        ranked = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
        )
        star_edges = ranked.mapInArrow(
            partial(_contract_batches, rows_per_task),
            f"id {node_type}, root {node_type}",
        )
        star_edges = materialize(star_edges)
        parents = materialize(
            star_edges.groupBy("id").agg(
                F.expr(f"min_by(root, xxhash64(root, {seed})) AS parent"),
                F.expr("if(min(root) = max(root), 0, count(*) - 1) AS links"),
            )
        )
        parents_by_pass.append(parents.select("id", "parent"))
        remaining_links = parents.agg(F.sum("links")).first()[0]
        if not remaining_links:
            break
        shared_nodes = lookup_join(
            star_edges, parents.filter("links > 0").drop("links"), ["id"]
        )
        edges = materialize(
            shared_nodes.filter("root != parent")
            .selectExpr("root AS a", "parent AS b")
            .distinct()
        )
        edges = edges.repartitionByRange(
            math.ceil(edges.count() / rows_per_task), "a", "b"
        )
        edges = edges.sortWithinPartitions("a")

    roots = parents_by_pass.pop().toDF("id", "root")
    for parents in reversed(parents_by_pass):
        joined = lookup_join(parents, roots.toDF("parent", "root"), ["parent"], "left")
        roots = materialize(joined.selectExpr("id", "coalesce(root, parent) AS root"))
    return roots


def _contract_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract the components in a partition, buffering about ``limit`` edges in memory at a time."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows > limit:
            yield _contract(pa.Table.from_batches(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)
    return pa.record_batch(
        [nodes, nodes.take(local_roots(len(nodes), src, dst))], ["id", "root"]
    )
