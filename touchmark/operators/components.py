"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass every node is replaced by the neighbour, or itself, with the lowest hash. Whatever the graph's shape,
this removes a constant fraction of the nodes on average, so long chains take only logarithmically many passes and
each pass is cheaper than the one before. Joins on high-degree nodes are salted according to their degree.

However few edges remain, each pass uses memory for its query plans and broadcasts. So between passes, tasks apply
path compression to integer nodes, a bounded block of edges at a time, which avoids the long tail of small passes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from touchmark.operators.skew import ROWS_PER_TASK, salted_join
from touchmark.session import checkpoint, scratch_tables

# Pickle this module's functions by value, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``, its degree as ``count``, and its lowest-hash neighbour (or itself) as ``component``."""
    min_node = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("lowest")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lowest", F.xxhash64(F.lit(seed), "lowest")).alias("component"),
        F.count("*").alias("count"),
    )


def _relabel(
    rows: DataFrame,
    column: str,
    labels: DataFrame,
    degrees: DataFrame,
    edges_per_task: int,
) -> DataFrame:
    """Replace the node in ``column`` with its ``component`` in ``labels``, leaving unmatched nodes unchanged."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    key_counts = degrees.select(F.col("node").alias(column), "count")
    joined = salted_join(
        rows,
        mapping,
        [column],
        "left",
        edges_per_task,
        spread_by=rows.columns,
        sizes=key_counts,
    )
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(
        *rows.columns
    )


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Yield all rows of the batches as tables of at most ``size`` rows."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) > size:
            yield table.slice(0, size)
            table = table.slice(size)
        buffer = table.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_star_edges(block: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the lowest-hash node of its component within the block."""
    endpoints = np.concatenate([block["a"], block["b"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(
        np.concatenate([block["hash_a"], block["hash_b"]])[first_indices]
    )
    nodes, parents = nodes[hash_order], np.arange(len(nodes))
    a, b = np.argsort(hash_order)[inverse_indices].reshape(2, -1)
    while (is_unmerged := parents[a] != parents[b]).any():
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    is_leaf = nodes != nodes[parents]
    return pa.record_batch([nodes[is_leaf], nodes[parents[is_leaf]]], ["a", "b"])


def _compress_paths(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Rewrite the edges as star graphs centred on the representatives that the pass with this ``seed`` will choose.

    Nodes and components are preserved. The nodes must be integers, and there must be no self-loops.
    """
    return (
        edges.coalesce(math.ceil(edges.count() / edges_per_task))
        .withColumns(
            {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(
            lambda batches: map(
                _build_star_edges, _rechunk_batches(batches, edges_per_task)
            ),
            edges.schema,
        )
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``: the id of one of its members."""
    with scratch_tables(edges.sparkSession) as store:
        passes = []
        edges = store(edges.select("a", "b"))
        while not passes or not edges.isEmpty():
            if passes and isinstance(edges.schema["a"].dataType, IntegralType):
                edges = store(_compress_paths(edges, len(passes), edges_per_task))
            representatives = store(_representatives(edges, seed=len(passes)))
            passes.append(representatives)
            for endpoint in "ab":
                edges = _relabel(
                    edges, endpoint, representatives, representatives, edges_per_task
                )
            cross_edges = edges.filter(F.col("a") != F.col("b"))
            edges = store(
                cross_edges.select(
                    F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
                ).distinct()
            )

        # A representative with no label in a later pass had no edges left, so it already identifies a whole component.
        labels = passes.pop().select("node", "component")
        for mapping in reversed(passes):
            labels = store(
                _relabel(
                    mapping.select("node", "component"),
                    "component",
                    labels,
                    mapping,
                    edges_per_task,
                )
            )
        return checkpoint(labels)
