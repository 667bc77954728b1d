"""Estimate the incremental lift of re-engagement ads from randomised holdout experiments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import time_bucket
from touchmark.functions.measures import or_default, ratio, sum_if, sums
from touchmark.functions.traffic import (
    USER_KEY,
    all_not_null,
    is_payment,
    is_user_action,
)
from touchmark.operators.filters import deduplicate_conversions
from touchmark.sources.tables import Source, open_tables

_EXPERIMENT_KEYS = ["advertiser_id", "publisher_id"]


def _get_participants(exposures: DataFrame) -> DataFrame:
    """Return each experiment's users, with the hour (``entered``) and group assignment of their first exposure."""
    first_exposure = F.min(F.struct("log_created", "exposure_id", "held_out"))
    return (
        exposures.filter(
            all_not_null(*_EXPERIMENT_KEYS, USER_KEY, "log_created", "held_out")
        )
        .groupBy(*_EXPERIMENT_KEYS, USER_KEY)
        .agg(
            first_exposure["held_out"].alias("held_out"),
            time_bucket(first_exposure["log_created"]).alias("entered"),
        )
    )


def _compute_outcomes(
    participants: DataFrame, conversions: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Compute each participant's ``outcome`` and pre-experiment ``stratum`` (0 inactive, 1 active, 2 paying).

    Activity is pre-aggregated by hour to limit join skew: even a cloned device contributes at most one row per hour
    to each of its experiments.
    """
    hourly_activity = (
        deduplicate_conversions(
            conversions.filter(is_user_action()),
            USER_KEY,
            "log_created",
            "revenues_usd",
        )
        .groupBy(USER_KEY, time_bucket("log_created").alias("hour"))
        .agg(
            F.max(F.when(is_payment(), 2).otherwise(1)).alias("standing"),
            *sums("revenues_usd"),
        )
    )
    hours_since_entry = F.col("hour") - F.col("entered")
    return (
        participants.join(hourly_activity, USER_KEY, "left")
        .groupBy(*_EXPERIMENT_KEYS, USER_KEY, "held_out")
        .agg(
            or_default(
                F.max(
                    F.when(
                        hours_since_entry.between(-24 * days_before, -1),
                        F.col("standing"),
                    )
                ),
                0,
            ).alias("stratum"),
            sum_if(hours_since_entry.between(0, 24 * days_after - 1), "revenues_usd")
            .cast("double")
            .alias("outcome"),
        )
    )


def holdout_lift(
    spark: SparkSession, source: Source, days_before: int = 28, days_after: int = 14
) -> DataFrame:
    """Estimate incremental revenue per treated user in the ``days_after`` entry, by advertiser and publisher.

    A user's first exposure in an experiment determines their group, regardless of later exposures. The holdout
    probability depends on whether a user was inactive, active or paying in the ``days_before``, so treatment and
    control are compared within these strata, weighted by treated users. Both windows use whole clock hours.

    ``compared_users`` counts treated users in strata that also have control users. If there are none, the lift is
    null. A single-user group contributes no variance, so ``standard_error`` is understated for very small experiments.
    """
    if min(days_before, days_after) < 1:
        raise ValueError("days_before and days_after must be at least 1")
    tables = open_tables(spark, source)
    participants = _get_participants(tables["reengagement_exposures"])
    treatment, control = (
        F.when(F.col("held_out") == is_held_out, F.col("outcome"))
        for is_held_out in (False, True)
    )

    def variance_of_mean(outcome: Column) -> Column:
        return ratio(or_default(F.var_samp(outcome), 0), F.count(outcome))

    strata = (
        _compute_outcomes(
            participants, tables["log_conversions"], days_before, days_after
        )
        .groupBy(*_EXPERIMENT_KEYS, "stratum")
        .agg(
            F.count(treatment).alias("shown_users"),
            F.count(control).alias("held_out_users"),
            (F.avg(treatment) - F.avg(control)).alias("lift"),
            (variance_of_mean(treatment) + variance_of_mean(control)).alias("noise"),
        )
    )
    weight = F.col("shown_users")
    compared_users = sum_if(all_not_null("lift"), "shown_users")
    return strata.groupBy(*_EXPERIMENT_KEYS).agg(
        *sums("shown_users", "held_out_users"),
        compared_users.alias("compared_users"),
        ratio(F.sum(weight * F.col("lift")), compared_users).alias("lift_per_user"),
        ratio(F.sqrt(F.sum(weight**2 * F.col("noise"))), compared_users).alias(
            "standard_error"
        ),
    )
