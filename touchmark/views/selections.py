"""Views of the conversions that pass each report filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import REPORT_WINDOW
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    is_clean,
    is_paid_reengagement,
    is_reengagement_activity,
)
from touchmark.operators.filters import (
    filter_by_advertiser,
    filter_cohort_scope,
    filter_by_window,
    filter_until_horizon,
)
from touchmark.params import DateWindow, ReportParams
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions


def _select_conversion_columns(conversions: DataFrame, *columns: str) -> DataFrame:
    return to_output_types(
        conversions, "log_id", "advertiser_id", "log_created", *columns, "revenues_usd"
    )


def revenue_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion's revenue and cost using finance's column names, with an explicit currency column."""
    return to_output_types(
        read_conversions(spark, source),
        F.col("log_id").alias("entry_id"),
        F.col(USER_KEY).alias("user_id"),
        F.col("log_created").alias("booked_at"),
        F.col("revenues_usd").alias("credit"),
        F.col("costs").alias("debit"),
        F.lit("USD").alias("currency"),
    )


def advertiser_conversions(
    spark: SparkSession, source: Source, advertiser_id: int | None = None
) -> DataFrame:
    """Return one advertiser's conversions, defaulting to the advertiser with the most conversions."""
    conversions = read_conversions(spark, source)
    if advertiser_id is not None:
        return _select_conversion_columns(
            filter_by_advertiser(conversions, advertiser_id), "site_id"
        )
    top_advertiser_id = conversions.agg(
        F.mode("advertiser_id", deterministic=True)
    ).scalar()
    return _select_conversion_columns(
        conversions.filter(F.col("advertiser_id") == top_advertiser_id), "site_id"
    )


def clean_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return approved conversions, excluding those from debug builds and test profiles."""
    return _select_conversion_columns(
        read_conversions(spark, source).filter(is_clean()), "log_type"
    )


def conversions_of_types(
    spark: SparkSession, source: Source, log_types: tuple[str, ...] = ACTIVITY_TYPES
) -> DataFrame:
    """Return conversions of the given types, defaulting to the types that count a user as active."""
    return _select_conversion_columns(
        read_conversions(spark, source).filter(has_type(*log_types)), "log_type"
    )


def window_conversions(
    spark: SparkSession, source: Source, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Return conversions within a date window, including its first and last days in full."""
    return _select_conversion_columns(
        filter_by_window(read_conversions(spark, source), window)
    )


def cohort_conversions(
    spark: SparkSession,
    source: Source,
    window: DateWindow = REPORT_WINDOW,
    horizon_days: int = 30,
) -> DataFrame:
    """Return conversions up to the horizon for users who installed within the window."""
    params = ReportParams(window, horizon_days=horizon_days)
    return _select_conversion_columns(
        filter_cohort_scope(read_conversions(spark, source), params), "install_created"
    )


def conversions_through_horizon(
    spark: SparkSession,
    source: Source,
    window: DateWindow = REPORT_WINDOW,
    horizon_days: int = 30,
) -> DataFrame:
    """Return conversions from 00:00 on the window's first day through 00:00 on the horizon date, inclusive."""
    params = ReportParams(window, horizon_days=horizon_days)
    return _select_conversion_columns(
        filter_until_horizon(read_conversions(spark, source), params, closed=True)
    )


def reengagement_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversions that start or follow a re-engagement."""
    activity = read_conversions(spark, source).filter(is_reengagement_activity())
    return _select_conversion_columns(activity, "is_reengagement", "reengagement_id")


def paid_reengagement_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversions of users re-engaged by a known publisher."""
    return _select_conversion_columns(
        read_conversions(spark, source).filter(is_paid_reengagement()),
        "reengagement_publisher_id",
    )
