"""User journey analytics: install-to-purchase funnels and activity before and after re-engagement."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import day, duration, elapsed_seconds, time_bucket
from touchmark.functions.measures import or_default, ratio, sum_if, sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_payment,
    is_user_action,
    starts_reengagement,
)
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.journeys import (
    INSTALLED,
    count_transitions,
    compute_funnel_steps,
)
from touchmark.operators.lookups import null_safe_join
from touchmark.operators.propagation import propagate
from touchmark.operators.skew import salted_join
from touchmark.operators.windows import (
    cumulative_histogram,
    exact_percentile,
    group_total,
    sliced_running_sums,
)
from touchmark.session import checkpoint
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions

WEEK_HOURS = 168

# Onboarding funnel steps in order, mapping each output column to the event type that completes the step.
ONBOARDING_STEPS = MappingProxyType(
    {
        "registered": "registration",
        "tutored": "tutorial_complete",
        "purchased": "purchase",
    }
)

_PAID, _LOST = "paid", "lost"


def time_to_first_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the payer count and the exact median and p90 time to first purchase per install publisher."""
    cohort_keys = ["advertiser_id", "install_publisher_id"]
    actions = read_conversions(spark, source).filter(is_user_action())
    return (
        compute_funnel_steps(actions, {"paid": is_payment()}, cohort_keys)
        .withColumn("wait", elapsed_seconds("installed_at", "paid_at"))
        .transform(cumulative_histogram, cohort_keys, "wait")
        .groupBy(*cohort_keys)
        .agg(
            F.sum("frequency").alias("users"),
            sum_if(all_not_null("wait"), "frequency").alias("payers"),
            exact_percentile("wait", 50).alias("p50_seconds"),
            exact_percentile("wait", 90).alias("p90_seconds"),
        )
    )


def event_funnel(
    spark: SparkSession,
    source: Source,
    steps: Mapping[str, str] = ONBOARDING_STEPS,
    within_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Count users who complete each step in order within ``within_hours`` of install, per app and install publisher."""
    cohort_keys = ["advertiser_id", "site_id", "install_publisher_id"]
    actions = read_conversions(spark, source).filter(is_user_action())
    conditions = {
        step: has_type("event") & (F.col("event_type") == event)
        for step, event in steps.items()
    }
    deadline = F.col("installed_at") + duration(hours=within_hours)
    return (
        compute_funnel_steps(actions, conditions, cohort_keys)
        .groupBy(*cohort_keys)
        .agg(
            F.count("*").alias(INSTALLED),
            *(F.count_if(F.col(f"{step}_at") < deadline).alias(step) for step in steps),
        )
    )


def event_purchase_chances(
    spark: SparkSession, source: Source, max_moves: int = 20
) -> DataFrame:
    """Estimate, per action type, the probability of a first payment within ``max_moves`` further actions.

    Each advertiser's journeys are modelled as a Markov chain, whose states are log types and event types.
    """
    state = F.when(is_payment(), _PAID).otherwise(
        F.concat_ws(":", "log_type", "event_type")
    )
    actions = read_conversions(spark, source).filter(
        is_user_action() & has_type(*ACTIVITY_TYPES)
    )
    states = deduplicate_conversions(
        actions, "advertiser_id", USER_KEY, "log_created", state.alias("state")
    )
    transitions = checkpoint(
        count_transitions(states, ["advertiser_id"], goal=_PAID, dead_end=_LOST)
    )

    # Reverse the edges to propagate probabilities to preceding states. A self-loop makes the paid state absorbing.
    reversed_edges = transitions.select(
        "advertiser_id",
        F.col("next_state").alias("source"),
        F.col("state").alias("target"),
        ratio("moves", group_total("moves", ["advertiser_id", "state"])).alias(
            "weight"
        ),
    )
    paid_self_loops = (
        transitions.select("advertiser_id")
        .distinct()
        .select("*", F.lit(_PAID), F.lit(_PAID), F.lit(1.0))
    )
    probabilities = propagate(
        reversed_edges.union(paid_self_loops), "advertiser_id", max_moves, origin=_PAID
    )
    visits = transitions.groupBy("advertiser_id", "state").agg(*sums(visits="moves"))
    return null_safe_join(
        visits,
        probabilities.toDF("advertiser_id", "state", "pay_chance"),
        ["advertiser_id", "state"],
    )


def _filter_near_reengagements(actions: DataFrame, window_hours: int) -> DataFrame:
    """Keep actions within ``window_hours``, rounded up to calendar days, of any of the user's re-engagements."""
    window_days = ceil(window_hours / 24)
    dated_actions = actions.withColumn("day_no", F.unix_date(day("log_created")))
    start_days = (
        dated_actions.filter(starts_reengagement())
        .select(USER_KEY, "day_no")
        .distinct()
    )
    days_in_window = F.explode(
        F.sequence(F.col("day_no") - window_days, F.col("day_no") + window_days)
    )
    candidate_days = start_days.withColumn("day_no", days_in_window).distinct()
    return salted_join(
        dated_actions, candidate_days, [USER_KEY, "day_no"], spread_by=["log_id"]
    )


def _build_timeline_with_checkpoints(
    actions: DataFrame, keys: list[str], window_hours: int
) -> DataFrame:
    """Build a timeline of user actions with three zero-valued marker rows per re-engagement for reading running totals.

    ``side`` is -1, 0 and 1 for the markers before, at and after the re-engagement ``start``, and null for an action.
    """

    def build_entry(side: int | None, action_count: int, revenues: Column) -> Column:
        return F.struct(
            F.lit(side).cast("int").alias("side"),
            (F.col("log_created") + duration(hours=(side or 0) * window_hours)).alias(
                "time"
            ),
            F.lit(action_count).alias("actions"),
            revenues.alias("revenues"),
        )

    action = build_entry(None, 1, or_default("revenues_usd", 0))
    markers = [build_entry(side, 0, F.lit(0)) for side in (-1, 0, 1)]
    entries = F.when(starts_reengagement(), F.array(action, *markers)).otherwise(
        F.array(action)
    )
    reengagement_key = F.when(starts_reengagement(), F.struct("log_id", *keys))
    return actions.select(USER_KEY, reengagement_key.alias("start"), F.inline(entries))


def reengagement_before_after(
    spark: SparkSession, source: Source, hours: int = WEEK_HOURS
) -> DataFrame:
    """Compare user actions and revenue in the ``hours`` before and after each re-engagement, per publisher.

    The after window includes the re-engagement itself. Each window total is the difference between the user's
    running totals at two marker rows. This avoids a range join between re-engagements and actions, so the cost
    scales with row count even for users with many of both.
    """
    keys = ["advertiser_id", "reengagement_publisher_id"]
    engagement = read_conversions(spark, source).filter(
        is_user_action() & has_type(*ENGAGEMENT_TYPES)
    )
    actions = deduplicate_conversions(
        engagement, USER_KEY, "log_created", "revenues_usd", "is_reengagement", *keys
    )
    # Sort markers before actions with the same timestamp, so their totals include only strictly earlier actions.
    order_by = ["time", F.asc_nulls_last("side")]
    timeline = _build_timeline_with_checkpoints(
        _filter_near_reengagements(actions, hours), keys, hours
    )
    running_totals = sliced_running_sums(
        timeline, [USER_KEY], order_by, time_bucket("time"), ["actions", "revenues"]
    )

    def sum_between_markers(measure: str, from_side: int) -> Column:
        start_total, end_total = (
            sum_if(F.col("side") == side, f"{measure}_cum")
            for side in (from_side, from_side + 1)
        )
        return end_total - start_total

    window_totals = {
        "actions_before": sum_between_markers("actions", -1),
        "actions_after": sum_between_markers("actions", 0),
        "revenues_before": sum_between_markers("revenues", -1),
        "revenues_after": sum_between_markers("revenues", 0),
    }
    return to_output_types(
        running_totals.filter(all_not_null("side"))
        .groupBy("start")
        .agg(*(total.alias(name) for name, total in window_totals.items()))
        .select("start.*", *window_totals)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("reengagements"),
            F.count_if(F.col("actions_before") > 0).alias("already_active"),
            *sums(*window_totals),
        )
    )
