"""Sessionization of activity. A new session starts when inactivity exceeds the session gap.

Besides its keys, a span has a ``session_start``, a ``session_end`` and any number of additive measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import duration, time_bucket
from touchmark.functions.measures import or_default, sums

SESSION_GAP_MINUTES = 30


def build_activity_spans(
    df: DataFrame,
    keys: Sequence[str],
    gap_minutes: int = SESSION_GAP_MINUTES,
    **measures: Column,
) -> DataFrame:
    """Aggregate conversions into one span per key and ``gap_minutes`` time bucket, with the given measures.

    Events within a bucket cannot be more than the gap apart, so they share a session. Even a hot key produces
    at most 48 spans a day at the default gap, and most of the aggregation happens before the shuffle.
    """
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, got {gap_minutes}")
    return (
        df.groupBy(*keys, time_bucket("log_created", 60 * gap_minutes).alias("slot"))
        .agg(
            F.min("log_created").alias("session_start"),
            F.max("log_created").alias("session_end"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each key's spans that overlap or are at most the gap apart. The resulting sessions can be merged again."""
    measures = [
        name
        for name in spans.columns
        if name not in (*keys, "session_start", "session_end")
    ]
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + duration(
        minutes=gap_minutes
    )
    return (
        spans.withColumn("after_pause", or_default(is_new_session, True))
        .withColumn("session_no", F.count_if("after_pause").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums(*measures),
        )
        .drop("session_no")
    )
