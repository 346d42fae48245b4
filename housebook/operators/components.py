"""Connected components of a graph given as an edge list of integer nodes.

Uses randomised contraction: in each iteration, every node merges into whichever of its neighbours,
or itself, comes first in a pseudo-random order. On average at most three quarters of the nodes
remain, so the iteration count is logarithmic in the graph's size regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.operators.joins import join_lookup, join_materialized
from housebook.sources.scratch import materialize, materialize_with_cleanup

# With at most this many edges left, a single task can finish using a few megabytes of memory.
MAX_LOCAL_EDGES = 250_000


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast(
        "long"
    ).alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` node that it merges into."""

    def priority(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    edge_target = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), edge_target.alias("target")
    )
    best_target = F.min_by("target", priority("target"))
    return materialize(candidates.groupBy("node").agg(best_target.alias("target")))


def _apply_merges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_materialized(
            edges, merges.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _deduplicate_edges(edges)


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` its component ``label``. The graph must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "label": nodes[root]})

    return edges.coalesce(1).mapInArrow(label_partition, "node long, label long")


def _contract_graph(edges: DataFrame, max_local_edges: int) -> DataFrame:
    edges = _deduplicate_edges(edges)
    merge_history = []
    while edges.count() > max_local_edges:
        merge_history.append(_choose_merges(edges, seed=len(merge_history)))
        edges = _apply_merges(edges, merge_history[-1])

    labels = _label_remaining_components(edges)
    if not merge_history:
        return labels.withColumnRenamed("label", "component")
    for merges in reversed(merge_history):
        joined = join_lookup(
            merges, labels.withColumnRenamed("node", "target"), ["target"], "left"
        )
        labels = joined.select("node", F.coalesce("label", "target").alias("label"))
    labels = materialize(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_lookup(labels, component_ids, ["label"]).select("node", "component")


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the smallest node of its ``component``.

    Nodes that have only self-loops are omitted. Intermediate tables are deleted on completion.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_graph(edges, max_local_edges)
    )
