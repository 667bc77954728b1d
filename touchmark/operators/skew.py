"""Salted joins for skewed keys.

Adaptive query execution splits a skewed partition only if both sides were shuffled just for the join, and by default
not if the result is grouped by the same key again. Joining a DataFrame back to its own aggregate meets neither
condition, so such joins are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import or_default
from touchmark.functions.traffic import all_not_null

# A key with more rows than this gets one salt per ROWS_PER_TASK rows, up to MAX_SALTS.
ROWS_PER_TASK = 100_000
MAX_SALTS = 20_000

# Maximum number of hot keys to broadcast. A key beyond this limit holds at most 1 / MAX_HOT_KEYS of
# all rows, and is joined without salting.
MAX_HOT_KEYS = 20_000


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys whose row ``count`` exceeds ``rows_per_task``, with the number of ``salts`` for each."""
    return (
        sizes.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / rows_per_task), F.lit(MAX_SALTS)).alias(
                "salts"
            ),
        )
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    spread_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left_df.join(right_df, keys, how)`` with hot keys salted. ``right_df`` should have few rows per key.

    Only the hot keys' rows of ``right_df`` are replicated. The salt comes from a hash of the ``spread_by`` columns, or
    by default from the input partition ID, which distributes even identical rows. Unlike a random salt, both are
    stable across task retries. Callers that already have an approximate row ``count`` per key can pass it as
    ``sizes`` to avoid an extra pass over ``left_df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    sizes = left_df.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = F.broadcast(find_hot_keys(sizes, keys, rows_per_task))
    num_salts = or_default("salts", 1)
    salt_source = F.hash(*spread_by) if spread_by else F.spark_partition_id()
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(all_not_null(*keys), F.pmod(salt_source, num_salts)).otherwise(
        salt_source
    )
    salted_df = (
        left_df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("salts")
    )
    replicated_df = right_df.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.drop("salts"), [*keys, "salt"], how).drop(
        "salt"
    )
