"""Exact top-k search by inner product.

Queries and data are hash-partitioned into blocks by id, so similar vectors do not cause skew. Each block is indexed
once as a cover tree, every (query tree, data tree) pair is searched with one dual-tree traversal, and Spark merges the
per-block top-k results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.llm.cover_tree import CoverTree, DualTreeSearch
from touchmark.session import checkpoint


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(``scale`` * x). Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def _build_tree(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    list_array = block["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    min_dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    vectors = np.zeros((len(list_array), lengths.max()), min_dtype)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = values
    return pa.table(
        {
            "block": [key[0]],
            "tree": [CoverTree.build(block["vec_id"].to_numpy(), vectors).to_bytes()],
        }
    )


def _build_index(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return a DataFrame with one serialized ``tree`` per ``block`` of valid vectors, and the number of blocks."""
    valid_df = df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    num_blocks = max(math.ceil(valid_df.count() / block_rows), 1)
    trees = (
        valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
        .groupBy("block")
        .applyInArrow(_build_tree, "block bigint, tree binary")
    )
    return checkpoint(trees), num_blocks


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """For each query, find up to ``k`` rows of ``data`` with the highest inner product, excluding the query's own id.

    Args:
        queries: DataFrame with ``vec_id`` and ``vector`` (integer array) columns. Other columns are ignored.
        data: DataFrame to search, with the same columns.
        k: Maximum number of results per query.
        block_rows: Approximate number of vectors per tree, which bounds memory use per task.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Ties are broken by ascending
        ``vec_id``. Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping the
        smallest vector. Shorter vectors are zero-padded. The result is empty if either input is empty. An error is
        raised if vectors are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (query_trees, num_query_blocks), (data_trees, num_data_blocks) = _build_index(
        queries, block_rows
    ), _build_index(data, block_rows)

    def replicate_trees(
        trees: DataFrame, side: str, other_side: str, num_other_blocks: int
    ) -> DataFrame:
        other_block = F.explode(
            F.sequence(F.lit(0), F.lit(num_other_blocks - 1)).cast("array<bigint>")
        )
        return trees.toDF(f"{side}_block", f"{side}_tree").withColumn(
            f"{other_side}_block", other_block
        )

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["query_tree"], batch["data_tree"]):
                hits = DualTreeSearch(
                    *(CoverTree.from_bytes(tree.as_py()) for tree in pair), k
                ).results()
                yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])

    tree_pairs = replicate_trees(query_trees, "query", "data", num_data_blocks).join(
        replicate_trees(data_trees, "data", "query", num_query_blocks).hint("merge"),
        ["query_block", "data_block"],
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tree_pairs.mapInArrow(
            search_tree_pairs, "query_id bigint, vec_id bigint, score bigint"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
