"""Views of the derived date, period, publisher and label columns that the reports group by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.credit import (
    UNKNOWN,
    effective_publisher,
    is_assist,
    strict_effective_publisher,
)
from touchmark.functions.dates import (
    day,
    month_label,
    period_24h,
    period_day,
    week_label,
    year_month,
)
from touchmark.functions.measures import or_default
from touchmark.functions.traffic import is_paid_reengagement
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, open_tables, read_conversions


def _label_conversions(
    spark: SparkSession, source: Source, *columns: str, **labels: Column
) -> DataFrame:
    return to_output_types(
        read_conversions(spark, source).withColumns(labels), "log_id", *columns, *labels
    )


def credited_publishers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion's publisher under both attribution rules, which differ for unresolved re-engagements."""
    return _label_conversions(
        spark,
        source,
        "install_publisher_id",
        "reengagement_publisher_id",
        publisher_id=effective_publisher(),
        strict_publisher_id=strict_effective_publisher(),
    )


def credit_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Label each conversion as attributed to a re-engagement or to the install, defaulting to the install."""
    reason = F.when(is_paid_reengagement(), "reengagement").otherwise("install")
    return _label_conversions(
        spark, source, "reengagement_publisher_id", credited_for=reason
    )


def link_assist_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each attribution link with its assist flag."""
    links = open_tables(spark, source)["log_attributions"]
    return links.select(
        "conversion_id",
        "publisher_id",
        "attributed_publisher_id",
        is_assist().alias("is_assist"),
    )


def defaulted_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion's device, carrier and re-engagement age, filling missing values with report defaults."""
    return _label_conversions(
        spark,
        source,
        device_type=or_default("device_type", UNKNOWN),
        device_carrier=or_default("device_carrier", UNKNOWN),
        reengagement_interval_day=or_default("reengagement_interval_day", 0),
    )


def conversion_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion's date and its user's install date."""
    return _label_conversions(
        spark,
        source,
        "log_created",
        date=day("log_created"),
        install_date=day("install_created"),
    )


def install_horizons(
    spark: SparkSession, source: Source, horizon_days: int = 30
) -> DataFrame:
    """Return, for each conversion, the earliest horizon of any cohort report that includes its user's install."""
    return _label_conversions(
        spark,
        source,
        "install_created",
        horizon=F.date_add(day("install_created"), horizon_days),
    )


def retention_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Label each conversion with its 24-hour period since install."""
    timestamp_columns = ("install_created", "log_created")
    return _label_conversions(
        spark, source, *timestamp_columns, period=period_24h(*timestamp_columns)
    )


def cohort_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Label each conversion with its calendar-day period since install."""
    timestamp_columns = ("install_created", "log_created")
    return _label_conversions(
        spark, source, *timestamp_columns, period=period_day(*timestamp_columns)
    )


def conversion_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Sunday that labels each conversion's week."""
    return _label_conversions(
        spark, source, "log_created", week=week_label("log_created")
    )


def conversion_month_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion's month as a ``yyyymm`` number."""
    return _label_conversions(
        spark, source, "log_created", year_month=year_month("log_created")
    )


def conversion_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first day of each conversion's month."""
    return _label_conversions(
        spark, source, "log_created", month=month_label("log_created")
    )
