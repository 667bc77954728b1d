"""Iterative value propagation over many weighted graphs at once, used for PageRank and Markov chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import or_default, sums
from touchmark.operators.skew import ROWS_PER_TASK, find_hot_keys, salted_join
from touchmark.session import checkpoint

# Iterations per query. A higher value saves checkpoint writes, but recomputes more when an executor is lost.
STEPS_PER_CHECKPOINT = 5

_SOURCE_KEYS = ["graph", "source"]


def _iterate(
    edges: DataFrame,
    values: DataFrame,
    inflow: DataFrame,
    num_steps: int,
    edges_per_task: int,
) -> DataFrame:
    """Update each node's value to the weighted sum over its incoming edges plus ``inflow``, ``num_steps`` times.

    Edges are salted once to distribute those of high-degree nodes across tasks. Each iteration then shuffles only
    values, and iterations within one query share a single shuffle of the edges.
    """
    hot_keys = F.broadcast(
        checkpoint(
            find_hot_keys(
                edges.groupBy(*_SOURCE_KEYS).count(), _SOURCE_KEYS, edges_per_task
            )
        )
    )
    num_salts = or_default("salts", 1)
    salt = F.pmod(F.hash("target"), num_salts).alias("salt")
    edges = checkpoint(
        edges.join(hot_keys, _SOURCE_KEYS, "left").select(*edges.columns, salt)
    )
    for step in range(1, num_steps + 1):
        contributions = (
            values.withColumnRenamed("node", "source")
            .join(hot_keys, _SOURCE_KEYS, "left")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .join(edges, [*_SOURCE_KEYS, "salt"])
            .select(
                "graph",
                F.col("target").alias("node"),
                (F.col("weight") * F.col("value")).alias("value"),
            )
        )
        values = (
            contributions.unionByName(inflow)
            .groupBy("graph", "node")
            .agg(*sums("value"))
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == num_steps:
            values = checkpoint(values)
    return values


def _iterate_normalized(
    edges: DataFrame, nodes: DataFrame, num_steps: int, edges_per_task: int
) -> DataFrame:
    """Iterate from a uniform distribution, keeping each graph's total at 1.

    A virtual node holds the uniform share that every node receives in addition to its edge contributions. That share
    is linear in the previous values, so edges to and from the virtual node compute it within the same join.
    """
    virtual_node = F.struct(F.lit(None)).cast(
        edges.schema["source"].dataType.simpleString()
    )
    sizes = checkpoint(nodes.groupBy("graph").count())

    def make_edge(source: Column, target: Column, weight: Column) -> Column:
        return F.struct(
            source.alias("source"), target.alias("target"), weight.alias("weight")
        )

    weighted_targets = [
        (F.col("target"), F.col("weight")),
        (virtual_node, -F.col("weight") / F.col("count")),
    ]
    edge_structs = [
        make_edge(source, *pair)
        for source in (F.col("source"), virtual_node)
        for pair in weighted_targets
    ]
    augmented_edges = (
        salted_join(edges, sizes, ["graph"], rows_per_task=edges_per_task)
        .select("graph", F.inline(F.array(*edge_structs)))
        .groupBy(*_SOURCE_KEYS, "target")
        .agg(*sums("weight"))
    )
    uniform_values = sizes.select(
        "graph", virtual_node.alias("node"), (1 / F.col("count")).alias("value")
    )
    values = _iterate(
        checkpoint(augmented_edges),
        uniform_values,
        uniform_values,
        num_steps,
        edges_per_task,
    )
    shares = values.filter(F.isnull("node.id")).drop("node")
    node_shares = salted_join(
        nodes,
        shares,
        ["graph"],
        rows_per_task=edges_per_task,
        spread_by=["node"],
        sizes=sizes,
    )
    return (
        node_shares.unionByName(values.filter(F.isnotnull("node.id")))
        .groupBy("graph", "node")
        .agg(*sums("value"))
    )


def propagate(
    edges: DataFrame,
    key: str,
    num_steps: int,
    origin: str | None = None,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the ``value`` of every ``node`` in each graph after ``num_steps`` iterations.

    In each iteration, every edge contributes ``weight`` times the value of its ``source`` to its ``target``.

    Args:
        edges: Edge list with columns ``key``, ``source``, ``target`` and ``weight``. Nodes must be non-null.
        key: The column that identifies the graph. Null is treated as a separate graph.
        num_steps: The number of iterations.
        origin: The node initialized to 1. If None, values start from a uniform distribution, and any mass lost in an
            iteration is redistributed uniformly to keep the total at 1.
        edges_per_task: Nodes with more edges than this have them salted across several tasks.
    """
    # Struct keys make the joins null-safe, and leave the null node ID available for the virtual node.
    endpoints = (
        F.struct(F.col(endpoint).alias("id")).alias(endpoint)
        for endpoint in ("source", "target")
    )
    edges = checkpoint(edges.select(F.struct(key).alias("graph"), *endpoints, "weight"))
    nodes = checkpoint(
        edges.select(
            "graph", F.explode(F.array("source", "target")).alias("node")
        ).distinct()
    )
    if origin is None:
        values = _iterate_normalized(edges, nodes, num_steps, edges_per_task)
    else:
        initial_values = nodes.withColumn(
            "value", (F.col("node.id") == origin).cast("double")
        )
        values = _iterate(
            edges,
            initial_values,
            nodes.withColumn("value", F.lit(0.0)),
            num_steps,
            edges_per_task,
        )
    return values.select(
        F.col("graph")[key].alias(key), F.col("node.id").alias("node"), "value"
    )
