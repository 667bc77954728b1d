"""Fraud signals: rejected or inactive installs, click spikes and touches shared between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import day
from touchmark.functions.measures import or_default, ratio, sum_if, sums, sums_or_zero
from touchmark.functions.traffic import (
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_approved,
    is_clean,
    is_production,
)
from touchmark.operators.components import connected_components
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.lookups import with_publisher_name
from touchmark.operators.skew import salted_join
from touchmark.session import checkpoint
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, open_tables, read_conversions

_TOUCH_ID_COLUMN = "reengagement_attributable_id_unique1"


def publisher_traffic_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each publisher's share of rejected installs and of installs with no later engagement (``silent``)."""
    tables = open_tables(spark, source)
    keys = ["advertiser_id", "install_publisher_id"]
    conversions = tables["log_conversions"].filter(is_production())
    installs = deduplicate_conversions(
        conversions.filter(has_type("install")),
        *keys,
        USER_KEY,
        "log_created",
        "log_status",
        "costs",
    )
    last_actions = (
        conversions.filter(is_approved() & has_type(*ENGAGEMENT_TYPES))
        .groupBy(USER_KEY)
        .agg(F.max("log_created").alias("last_action"))
    )
    is_rejected = F.col("log_status") == "rejected"
    counts = (
        salted_join(installs, last_actions, [USER_KEY], "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("installs"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(
                or_default(F.col("last_action") < F.col("log_created"), True)
            ).alias("silent"),
            sum_if(is_rejected, "costs").alias("rejected_costs"),
        )
        .transform(with_publisher_name, tables, "install_publisher_id")
    )
    shares = (
        ratio(name, "installs").alias(f"{name}_share")
        for name in ("rejected", "silent")
    )
    return to_output_types(
        counts,
        *keys,
        "publisher_name",
        "installs",
        "rejected",
        "silent",
        "rejected_costs",
        *shares,
    )


def click_spike_days(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 14,
    factor: float = 3,
    min_clicks: int = 20,
) -> DataFrame:
    """Return days when a publisher's clicks exceed ``factor`` times its trailing daily mean, with that day's installs.

    The first ``baseline_days`` of the log are never flagged, because their baseline is incomplete.
    """
    if baseline_days < 1:
        raise ValueError(f"baseline_days must be at least 1, got {baseline_days}")
    tables = open_tables(spark, source)
    publisher_keys = ["advertiser_id", "publisher_id"]
    date = day("log_created").alias("date")
    daily_clicks = checkpoint(
        tables["log_attributables"]
        .filter(
            is_production()
            & has_type("click")
            & all_not_null(*publisher_keys, "log_created")
        )
        .groupBy(*publisher_keys, date)
        .agg(*sums_or_zero("clicks"))
    )
    daily_installs = (
        tables["log_conversions"]
        .filter(is_clean() & (F.col("installs") != 0))
        .groupBy(
            "advertiser_id", F.col("install_publisher_id").alias("publisher_id"), date
        )
        .agg(*sums("installs"))
    )
    baseline_window = (
        Window.partitionBy(*publisher_keys)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    is_spike = (F.col("clicks") >= min_clicks) & (
        F.col("clicks") * baseline_days > F.col("recent_clicks") * factor
    )
    has_baseline = (
        F.col("date")
        >= daily_clicks.agg(F.date_add(F.min("date"), baseline_days)).scalar()
    )
    return (
        daily_clicks.withColumn(
            "recent_clicks", or_default(F.sum("clicks").over(baseline_window), 0)
        )
        .filter(is_spike & has_baseline)
        .join(daily_installs, [*publisher_keys, "date"], "left")
        .withColumns(
            {
                "baseline": F.col("recent_clicks") / baseline_days,
                "installs": or_default("installs", 0),
            }
        )
        .select(*publisher_keys, "date", "clicks", "baseline", "installs")
    )


def shared_touch_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of users who share re-engagement touches, a sign of forwarded or replayed links.

    Each user of a touch gets an edge to its ``owner`` (the minimum user key) instead of to every other user. This
    yields the same components with one edge per user, and counts each touch once, under its owner.
    """
    attributed_conversions = read_conversions(spark, source).filter(
        all_not_null(USER_KEY, _TOUCH_ID_COLUMN)
    )
    user_touches = checkpoint(
        attributed_conversions.select(USER_KEY, _TOUCH_ID_COLUMN).distinct()
    )
    touches = user_touches.groupBy(_TOUCH_ID_COLUMN).agg(
        F.min(USER_KEY).alias("owner"), F.count("*").alias("users")
    )
    edges = (
        salted_join(
            user_touches, touches.filter(F.col("users") > 1), [_TOUCH_ID_COLUMN]
        )
        .filter(F.col(USER_KEY) != F.col("owner"))
        .select(F.col(USER_KEY).alias("a"), F.col("owner").alias("b"))
        .distinct()
    )
    touch_counts = touches.groupBy(F.col("owner").alias("node")).agg(
        F.count("*").alias("touches")
    )
    members = checkpoint(
        connected_components(edges)
        .join(touch_counts, "node", "left")
        .withColumnRenamed("node", USER_KEY)
    )
    rings = members.groupBy("component").agg(
        F.min(USER_KEY).alias("ring_id"),
        F.count("*").alias("ring_users"),
        *sums(ring_touches="touches"),
    )
    return salted_join(members.drop("touches"), rings, ["component"]).drop("component")
