"""Totals and running sums within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.measures import or_default, sums

# Maximum number of distinct integers per group that a quantile computation sorts in one task.
_VALUES_PER_SLICE = 1 << 16


def group_total(measure: str, keys: Sequence[str]) -> Column:
    """Return the group total on each row. Intended for pre-aggregated data, such as daily cohort rows."""
    return F.sum(measure).over(Window.partitionBy(*keys))


def running_sum(
    measure: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the inclusive running sum, nulls first. Intended for pre-aggregated data, such as daily cohort rows."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sliced_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_no: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_cum`` and ``<measure>_total`` for groups too large to sort in one task.

    Each group is split into slices that are summed independently, and every row is then offset by the total of the
    preceding slices. ``slice_no`` must be non-decreasing in ``order_by`` order, and measures must be non-null.
    """
    # A struct key makes the join null-safe.
    sliced_df = rows.withColumn("slice", F.struct(*keys, slice_no.alias("slice_no")))
    group_window = Window.partitionBy(*(f"slice.{key}" for key in keys))
    preceding_window = group_window.orderBy("slice.slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy("slice")
        .agg(*sums(*measures))
        .select(
            "slice",
            *(
                or_default(F.sum(m).over(preceding_window), 0).alias(f"{m}_cum")
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
        )
    )
    cumulative_cols = {
        f"{m}_cum": F.col(f"{m}_cum") + running_sum(m, ["slice"], order_by)
        for m in measures
    }
    return (
        sliced_df.join(offsets_df, "slice").withColumns(cumulative_cols).drop("slice")
    )


def cumulative_histogram(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a per-group cumulative histogram of the integer column ``value`` for :func:`exact_percentile`.

    Null values are included in the ``frequency`` row counts but excluded from ranking.
    """
    histogram = rows.groupBy(*keys, value).agg(F.count("*").alias("frequency"))
    ranked_df = histogram.withColumn(
        "ranked", F.when(F.col(value).isNull(), 0).otherwise(F.col("frequency"))
    )
    return sliced_running_sums(
        ranked_df, keys, [value], F.floor(F.col(value) / _VALUES_PER_SLICE), ["ranked"]
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Aggregate a :func:`cumulative_histogram` to the value at rank ``ceil(percent / 100 * n)``."""
    return F.min(
        F.when(
            F.col("ranked_cum") * 100 >= F.col("ranked_total") * percent, F.col(value)
        )
    )
