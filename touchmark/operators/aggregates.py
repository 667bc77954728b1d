"""Aggregations shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import sums
from touchmark.functions.traffic import USER_KEY, has_type, is_payment


def aggregate_per_user(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``paid`` and ``revenues`` per group and user. Rows with a null user form one extra row per group."""
    return rows.groupBy(*keys, USER_KEY).agg(
        F.max(is_payment()).alias("paid"), *sums(revenues="revenues_usd")
    )


def count_users(users: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the result of :func:`aggregate_per_user` into ``users``, ``payers`` and ``revenues`` per group."""
    return users.groupBy(*keys).agg(
        F.count(USER_KEY).alias("users"),
        F.count(F.when(F.col("paid"), F.col(USER_KEY))).alias("payers"),
        *sums("revenues"),
    )


def user_totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``users``, ``payers`` and ``revenues`` per group.

    Two distinct counts in one aggregation would make Spark triple every input row. Grouping by user first avoids
    that, spreads a large group over all tasks and partially aggregates a high-volume user's rows before the shuffle.
    """
    return count_users(aggregate_per_user(rows, keys), keys)


def union_facts(*facts: DataFrame) -> DataFrame:
    """Union aggregates with the same keys by column name, filling missing measures with 0."""
    columns = list(dict.fromkeys(name for fact in facts for name in fact.columns))
    aligned = (
        fact.select(*(c if c in fact.columns else F.lit(0).alias(c) for c in columns))
        for fact in facts
    )
    return reduce(DataFrame.unionByName, aligned)


def get_earliest_per_user(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``log_created``, ``log_id`` and ``columns`` of each user's earliest row, breaking ties by lowest id."""
    earliest = F.min(F.struct("log_created", "log_id", *columns))
    return (
        rows.groupBy(USER_KEY)
        .agg(earliest.alias("earliest"))
        .select(USER_KEY, "earliest.*")
    )


def get_first_installs(actions: DataFrame, *columns: str) -> DataFrame:
    """Return each user's earliest install, with its timestamp as ``installed_at`` and the given ``columns``."""
    installs = get_earliest_per_user(actions.filter(has_type("install")), *columns)
    return installs.select(
        USER_KEY, F.col("log_created").alias("installed_at"), *columns
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames, with the difference as ``change``."""
    deltas = after.withColumn("change", F.lit(1)).unionByName(
        before.withColumn("change", F.lit(-1))
    )
    return (
        deltas.groupBy(*after.columns).agg(*sums("change")).filter(F.col("change") != 0)
    )
