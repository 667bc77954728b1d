"""Frequent itemset mining with any number of additive measures.

MLlib's FP-growth counts only baskets, and sends all baskets that share an item to one task. Here identical baskets
are aggregated, and their subsets are extended a block of items at a time, with infrequent ones pruned between
blocks. No row ever expands more than ``2 ** ITEMS_PER_PASS``-fold, however large its basket is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import sums
from touchmark.session import checkpoint

ITEMS_PER_PASS = 10


def _extend_itemsets(candidates: DataFrame, block: Sequence[str]) -> DataFrame:
    """Emit one row per subset of the basket's items that are in ``block``, appending that subset to ``items``."""
    common_items = F.array_intersect(F.lit(list(block)), "basket")
    subset = F.filter("offered", lambda _, index: F.getbit("choice", index) == 1)
    return (
        candidates.withColumn("offered", common_items)
        .withColumn(
            "choice",
            F.explode(
                F.sequence(F.lit(0), F.pow(2, F.size("offered")).cast("int") - 1)
            ),
        )
        .withColumn("items", F.concat("items", subset))
    )


def frequent_itemsets(
    baskets: DataFrame,
    measures: Sequence[str],
    min_support: int,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Return every non-empty, sorted set of ``items`` that meets ``min_support``, with its summed ``measures``.

    ``baskets`` has a ``basket`` column, an array of distinct strings, and is read twice. The first measure is the
    support.
    """
    is_frequent = F.col(measures[0]) >= min_support
    item_totals = (
        baskets.select(F.explode("basket").alias("item"), *measures)
        .groupBy("item")
        .agg(*sums(*measures))
    )
    # Safe to collect: the number of frequent items is at most the mean basket size / the minimum relative support.
    remaining_items = sorted(
        item for (item,) in item_totals.filter(is_frequent).select("item").collect()
    )

    def aggregate_frequent(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("items").agg(*sums(*measures)).filter(is_frequent)

    candidates = baskets.withColumn("items", F.array().cast("array<string>"))
    while remaining_items:
        block = remaining_items[:items_per_pass]
        remaining_items = remaining_items[items_per_pass:]
        candidates = _extend_itemsets(candidates, block)
        if remaining_items:
            remaining_basket = F.array_intersect(
                F.lit(remaining_items), "basket"
            ).alias("basket")
            candidates = checkpoint(
                candidates.groupBy("items", remaining_basket).agg(*sums(*measures))
            )
            candidates = candidates.join(
                aggregate_frequent(candidates), "items", "left_semi"
            )
    return aggregate_frequent(candidates).filter(F.size("items") > 0)
