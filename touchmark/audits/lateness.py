"""Audits of late-arriving data and its effect on previously published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import DAY_SECONDS, day, elapsed_seconds
from touchmark.functions.measures import sum_if, sum_or_zero, sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
)
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.windows import cumulative_histogram, exact_percentile
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions

_APP_KEYS = ["advertiser_id", "site_id"]


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact arrival delay percentiles per app, for sizing the lookback window of a refresh."""
    delay = F.greatest(elapsed_seconds("log_created", "log_received"), F.lit(0))
    conversions = read_conversions(spark, source).filter(all_not_null("log_created"))
    return (
        deduplicate_conversions(conversions, *_APP_KEYS, delay.alias("delay"))
        .transform(cumulative_histogram, _APP_KEYS, "delay")
        .groupBy(*_APP_KEYS)
        .agg(
            F.sum("frequency").alias("log_rows"),
            sum_if(F.col("delay") > DAY_SECONDS, "frequency").alias("over_one_day"),
            exact_percentile("delay", 50).alias("p50_seconds"),
            exact_percentile("delay", 99).alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def extract_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare users and revenue as published at midnight with their final values, per app and date with late rows."""
    is_late = day("log_received") > day("log_created")
    return to_output_types(
        read_conversions(spark, source)
        .filter(is_clean() & has_type(*ACTIVITY_TYPES) & all_not_null("log_created"))
        .groupBy(*_APP_KEYS, day("log_created").alias("date"), USER_KEY)
        .agg(
            F.count_if(is_late).alias("late_rows"),
            F.max(~is_late).alias("seen_in_time"),
            sum_if(~is_late, "revenues_usd").alias("revenues_first"),
            sum_or_zero("revenues_usd").alias("revenues_final"),
        )
        .groupBy(*_APP_KEYS, "date")
        .agg(
            *sums("late_rows"),
            F.count(F.when(F.col("seen_in_time"), F.col(USER_KEY))).alias(
                "users_first"
            ),
            F.count(USER_KEY).alias("users_final"),
            *sums("revenues_first", "revenues_final"),
        )
        .filter(F.col("late_rows") > 0)
    )
