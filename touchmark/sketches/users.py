"""Approximate user counts, user value quantiles and heavy hitters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import calendar_periods, day
from touchmark.functions.measures import sums, sums_or_zero
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
    is_payment,
    is_user_action,
)
from touchmark.session import resolve_output_dir
from touchmark.sources.schemas import to_output_types
from touchmark.sources.store import write_extract
from touchmark.sources.tables import Source, read_conversions

# HyperLogLog with 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8 percent.
HLL_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_APP_KEYS = ["advertiser_id", "site_id"]


def _get_dated_activity(conversions_df: DataFrame) -> DataFrame:
    return conversions_df.filter(
        is_user_action() & has_type(*ACTIVITY_TYPES)
    ).withColumn("date", day("log_created"))


def daily_user_summaries(conversions_df: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of users for each app and day."""
    return (
        _get_dated_activity(conversions_df)
        .groupBy(*_APP_KEYS, "date")
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg(USER_KEY, HLL_BITS).alias("user_sketch"),
        )
    )


def estimate_users(
    summaries_df: DataFrame, grains: tuple[str, ...] = ("day", "week", "month", "all")
) -> DataFrame:
    """Estimate distinct users per app and period from one or more batches of :func:`daily_user_summaries`."""
    return (
        summaries_df.select("*", F.inline(calendar_periods("date", grains)))
        .groupBy(*_APP_KEYS, "grain", "period")
        .agg(
            *sums("log_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("approx_users"),
        )
    )


def approx_active_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write daily user summaries to ``output``, then estimate daily, weekly, monthly and all-time users from them."""
    summaries_df = daily_user_summaries(read_conversions(spark, source))
    return estimate_users(
        write_extract(
            summaries_df, resolve_output_dir(spark, output, "user_summaries")
        ).read()
    )


def approx_rolling_users(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Return approximate users and payers, and exact revenue, per install publisher over a rolling window.

    Each window spans ``days`` days and ends on a date with activity.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    publisher_keys = ["advertiser_id", "install_publisher_id"]
    daily_df = (
        _get_dated_activity(read_conversions(spark, source))
        .groupBy(*publisher_keys, "date")
        .agg(
            F.hll_sketch_agg(USER_KEY, HLL_BITS).alias("users"),
            F.hll_sketch_agg(F.when(is_payment(), F.col(USER_KEY)), HLL_BITS).alias(
                "payers"
            ),
            *sums_or_zero(revenues="revenues_usd"),
        )
    )
    rolling_window = (
        Window.partitionBy(*publisher_keys)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )

    def estimate(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_col).over(rolling_window)
        ).alias(f"approx_{sketch_col}")

    revenues = F.sum("revenues").over(rolling_window).alias("revenues")
    return to_output_types(
        daily_df,
        *publisher_keys,
        "date",
        estimate("users"),
        estimate("payers"),
        revenues,
    )


def approx_user_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each app's paying user count and the approximate p50, p90 and p99 of revenue per paying user."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_conversions(spark, source)
        .filter(is_clean() & all_not_null(USER_KEY) & (F.col("revenues_usd") != 0))
        .groupBy(*_APP_KEYS, USER_KEY)
        .agg(*sums(value="revenues_usd"))
        .filter(F.col("value") > 0)
        .groupBy(*_APP_KEYS)
        .agg(
            F.count("*").alias("payers"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find install ids, such as cloned devices or bots, that account for a large share of an advertiser's rows.

    Every id with at least ``share`` of the rows is returned, and none with less than half of that. A frequent-items
    sketch per advertiser replaces a count per id, so only the sketches are shuffled.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, got {share}")
    # A sketch that tracks m ids has an error below 4 / m of the row count, which here is share / 10.
    top_users = F.expr(
        f"approx_top_k({USER_KEY}, {ceil(2 / share)}, {ceil(40 / share)})"
    )
    return (
        read_conversions(spark, source)
        .filter(all_not_null("advertiser_id", USER_KEY))
        .groupBy("advertiser_id")
        .agg(top_users.alias("heaviest"), F.count("*").alias("advertiser_rows"))
        .select(
            "advertiser_id",
            F.inline("heaviest").alias(USER_KEY, "approx_rows"),
            "advertiser_rows",
        )
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("advertiser_rows"))
    )
