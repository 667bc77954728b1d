"""Incremental revenue from re-engagement ads, estimated by coarsened exact matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import day, week_label
from touchmark.functions.measures import ratio, sum_if, sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_user_action,
    starts_reengagement,
)
from touchmark.params import parse_date
from touchmark.session import checkpoint
from touchmark.sources.tables import Source, read_conversions

# Users are matched exactly on these covariates.
_STRATUM_KEYS = [
    "advertiser_id",
    "week",
    "idle_weeks",
    "activity_level",
    "has_paid",
    "won_before",
]

_PUBLISHER_KEYS = ["advertiser_id", "reengagement_publisher_id"]


def _build_user_weeks(
    activity: DataFrame, weeks_before: int, weeks_after: int
) -> DataFrame:
    """Return covariates and outcome for each user and week with activity in its lookback or outcome period.

    Users with no activity in the lookback have null ``idle_weeks`` and ``activity_level``: the dormant stratum.
    """
    publisher, reengaged_at, cost = (
        F.when(starts_reengagement(), F.col(name))
        for name in ("reengagement_publisher_id", "log_created", "costs")
    )
    first_reengagement = F.min(
        F.when(all_not_null("won_at"), F.struct("won_at", "won_by", "costs"))
    )
    weekly_activity = (
        activity.groupBy(
            "advertiser_id",
            USER_KEY,
            week_label("log_created").alias("active_week"),
            publisher.alias("won_by"),
        )
        .agg(
            F.count("*").alias("actions"),
            F.sum("revenues_usd").cast("double").alias("revenues"),
            F.min(reengaged_at).alias("won_at"),
            F.sum(cost).cast("double").alias("costs"),
        )
        # Repartition by user once, so that the following steps need no shuffle.
        .repartition("advertiser_id", USER_KEY)
        .groupBy("advertiser_id", USER_KEY, "active_week")
        .agg(*sums("actions", "revenues"), first_reengagement.alias("win"))
        .withColumn(
            "first_week",
            F.min("active_week").over(Window.partitionBy("advertiser_id", USER_KEY)),
        )
    )
    lag = F.col("lag")
    is_reengaged = all_not_null("win")
    in_lookback = lag > 0
    in_current_week = lag == 0
    in_outcome_period = lag <= 0
    return (
        weekly_activity.withColumn(
            "lag", F.explode(F.sequence(F.lit(1 - weeks_after), F.lit(weeks_before)))
        )
        .groupBy(
            "advertiser_id",
            USER_KEY,
            "first_week",
            F.date_add("active_week", 7 * lag).alias("week"),
        )
        .agg(
            F.min(F.when(in_lookback, lag)).alias("idle_weeks"),
            F.floor(F.log2(F.sum(F.when(in_lookback, F.col("actions"))))).alias(
                "activity_level"
            ),
            (F.count_if(in_lookback & (F.col("revenues") > 0)) > 0).alias("has_paid"),
            F.max(in_lookback & is_reengaged).alias("won_before"),
            F.max(in_current_week & is_reengaged).alias("treated"),
            F.max(in_outcome_period & is_reengaged).alias("won_since"),
            F.max(F.when(in_current_week, F.col("win.won_by"))).alias(
                "reengagement_publisher_id"
            ),
            F.max(F.when(in_current_week, F.col("win.costs"))).alias("costs"),
            F.max(in_current_week).alias("came_back"),
            sum_if(in_outcome_period, "revenues").alias("outcome"),
        )
    )


def _aggregate_strata(user_weeks: DataFrame) -> DataFrame:
    """Aggregate outcomes per stratum, for its controls and for each publisher's treated users.

    A control was first seen before the week and is not re-engaged during the outcome period. Most dormant controls
    have no activity and therefore no row, so they are counted as all previously seen users minus those with a row.
    """
    outcome = F.col("outcome")
    is_existing_user = F.col("first_week") < F.col("week")
    treated = F.when(
        F.col("treated") | (is_existing_user & ~F.col("won_since")), F.col("treated")
    )
    cell_keys = [*_STRATUM_KEYS, "treated", "reengagement_publisher_id"]
    observed_cells = checkpoint(
        user_weeks.withColumn("treated", treated)
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("users"),
            F.sum(outcome).alias("total"),
            F.sum(outcome**2).alias("squares"),
            F.count_if("came_back").alias("returners"),
            sum_if(F.col("came_back"), "outcome").alias("returned"),
            *sums("costs"),
            F.count_if(is_existing_user).alias("known"),
            F.count_if(F.col("first_week") == F.col("week")).alias("new"),
        )
    )
    existing_user_count = F.sum("new").over(
        Window.partitionBy("advertiser_id").orderBy("week")
    ) - F.col("new")
    inactive_controls = (
        observed_cells.groupBy("advertiser_id", "week")
        .agg(*sums("known", "new"))
        .withColumns(
            {
                "users": existing_user_count - F.col("known"),
                "total": F.lit(0.0),
                "squares": F.lit(0.0),
            }
        )
        .withColumns(dict.fromkeys(["has_paid", "won_before", "treated"], F.lit(False)))
    )
    cells = observed_cells.unionByName(
        inactive_controls, allowMissingColumns=True
    ).filter(all_not_null("treated"))
    return cells.groupBy(*cell_keys).agg(
        *sums("users", "total", "squares", "returners", "returned", "costs")
    )


def _compare_with_controls(cells: DataFrame) -> DataFrame:
    """Return the treated cells with their mean ``gain`` over the stratum's controls, null unless ``finished``."""
    mean = ratio("total", "users")
    variance = F.abs(ratio("squares", "users") - mean**2)

    def get_control_value(value: Column) -> Column:
        return F.max(F.when(F.col("finished") & ~F.col("treated"), value)).over(
            Window.partitionBy(*_STRATUM_KEYS)
        )

    comparisons = {
        "mean": mean,
        "variance": variance,
        "gain": mean - get_control_value(mean),
        "gain_over_returners": mean - get_control_value(ratio("returned", "returners")),
        "control_noise": get_control_value(ratio(variance, "users")),
    }
    return cells.withColumns(comparisons).filter("treated")


def _pool_strata(compared: DataFrame) -> DataFrame:
    """Average each publisher's strata, weighted by treated users.

    The standard error combines the variances of the treated and control means.
    """
    users = F.col("users")
    gain = F.col("gain")
    is_matched = all_not_null("gain")

    def weighted_mean(value: Column) -> Column:
        return ratio(F.sum(users * value), sum_if(value.isNotNull(), "users"))

    n_matched = sum_if(is_matched, "users")
    treated_var = F.abs(
        weighted_mean(F.col("variance") + gain**2) - weighted_mean(gain) ** 2
    )
    uplift_var = ratio(treated_var, n_matched - 1) + ratio(
        weighted_mean(users * F.col("control_noise")), n_matched
    )
    return compared.groupBy(*_PUBLISHER_KEYS).agg(
        F.sum(users).alias("reengaged_users"),
        sum_if(~F.col("finished"), "users").alias("unfinished_users"),
        n_matched.alias("matched_users"),
        weighted_mean(F.when(is_matched, F.col("mean"))).alias("revenues_per_user"),
        weighted_mean(gain).alias("uplift_per_user"),
        F.sqrt(uplift_var).alias("standard_error"),
        weighted_mean(F.col("gain_over_returners")).alias("uplift_over_returners"),
        F.sum(users * gain).alias("extra_revenues"),
        sum_if(is_matched, "costs").alias("costs"),
    )


def reengagement_uplift(
    spark: SparkSession,
    source: Source,
    weeks_before: int = 4,
    weeks_after: int = 2,
    as_of: date | str | None = None,
) -> DataFrame:
    """Compare the revenue of each publisher's re-engaged users with that of matched controls.

    Users are matched on advertiser and week, and on their idle weeks, activity level, payer status and prior
    re-engagement in the ``weeks_before``; all who were idle for longer share one stratum. The outcome is their revenue
    in the ``weeks_after``, starting with that week.

    The logs do not show who saw an ad and ignored it, so two estimates bracket the effect. ``uplift_per_user``
    attributes the return itself to the ad; ``uplift_over_returners`` compares only with controls who returned
    organically that week, as if everyone would have returned anyway.

    ``reengaged_users`` counts every user once per week in which they were re-engaged. The estimates use only the
    ``matched_users``. The others have no matching control, or are ``unfinished_users`` whose outcome period is
    incomplete on ``as_of``. That defaults to the latest ``log_received`` date, since device clocks are unreliable.
    """
    if min(weeks_before, weeks_after) < 1:
        raise ValueError("weeks_before and weeks_after must be at least 1")
    activity = read_conversions(spark, source).filter(
        is_user_action() & has_type(*ACTIVITY_TYPES)
    )
    as_of_date = (
        activity.agg(day(F.max("log_received"))).first()[0]
        if as_of is None
        else parse_date(as_of)
    )
    return (
        _aggregate_strata(_build_user_weeks(activity, weeks_before, weeks_after))
        .withColumn(
            "finished", F.date_add("week", 7 * weeks_after) <= F.lit(as_of_date)
        )
        .transform(_compare_with_controls)
        .transform(_pool_strata)
    )
