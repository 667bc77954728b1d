"""Funnel and state transition analysis over each user's ordered events.

A cloned device can account for a large share of the log, so no step here sorts all of a user's rows in one task.
Rows are first reduced per user and hour to the few that can affect the result, and only those are shuffled by user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchmark.functions.dates import time_bucket
from touchmark.functions.measures import or_default, sums
from touchmark.functions.traffic import USER_KEY, has_type

INSTALLED = "installed"


def _earliest_step_time(
    step: str, window: WindowSpec, min_time_col: str | None
) -> Column:
    """Return the earliest timestamp of ``step`` in the window, at or after ``min_time_col`` if given."""
    is_step = (
        F.col(step)
        if min_time_col is None
        else F.col(step) & (F.col("log_created") >= F.col(min_time_col))
    )
    return F.min(F.when(is_step, F.col("log_created"))).over(window)


def _filter_step_candidates(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Keep the rows at which a user could reach a step, for any funnel position at the start of that row's hour."""
    hour_window = Window.partitionBy(USER_KEY, "hour")
    events = events.withColumn("hour", time_bucket("log_created"))
    prev_cols: list[str] = []
    predicates = []
    for step in steps:
        time_cols = {
            f"{step}_{i}": _earliest_step_time(step, hour_window, c)
            for i, c in enumerate([None, *prev_cols])
        }
        events = events.withColumns(time_cols)
        predicates += [
            F.col(step) & (F.col("log_created") == F.col(name)) for name in time_cols
        ]
        prev_cols = list(time_cols)
    return events.filter(reduce(or_, predicates))


def compute_funnel_steps(
    actions: DataFrame, steps: Mapping[str, Column], cohort_cols: Sequence[str]
) -> DataFrame:
    """Compute when each user reaches each of the ordered ``steps``, starting from their earliest install.

    A step is reached at the first row that meets its condition at or after the time of the previous step. Returns
    one row per user with an install: that install's ``cohort_cols``, ``installed_at``, and ``<step>_at`` for each
    step, null if it is never reached.
    """
    conditions = {INSTALLED: has_type("install"), **steps}
    install = F.when(
        has_type("install"), F.struct("log_created", "log_id", *cohort_cols)
    )
    events = (
        actions.filter(reduce(or_, conditions.values()))
        .groupBy(USER_KEY, "log_created")
        .agg(
            F.min(install).alias("install"),
            *(F.max(is_step).alias(step) for step, is_step in conditions.items()),
        )
    )
    timeline = _filter_step_candidates(events, list(conditions))
    time_cols: list[str] = []
    for step in conditions:
        prev_col = time_cols[-1] if time_cols else None
        timeline = timeline.withColumn(
            f"{step}_at",
            _earliest_step_time(step, Window.partitionBy(USER_KEY), prev_col),
        )
        time_cols.append(f"{step}_at")
    first_installs = timeline.filter(F.col("log_created") == F.col(time_cols[0]))
    return first_installs.select(
        USER_KEY,
        *(F.col("install")[name].alias(name) for name in cohort_cols),
        *time_cols,
    )


def _truncate_at_goal(
    rows: DataFrame, at_goal: Column, in_order: WindowSpec
) -> DataFrame:
    """Drop the rows after the first one that satisfies ``at_goal`` in each window partition."""
    past_goal = F.max(at_goal).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("past_goal", or_default(past_goal, False)).filter(
        ~F.col("past_goal")
    )


def _count_hourly_transitions(
    states: DataFrame, user_keys: Sequence[str], goal: str
) -> DataFrame:
    """Return one row per user and hour with its transition counts. The hour's last event has a null ``next_state``."""
    at_goal = F.col("state") == goal
    window = Window.partitionBy(*user_keys, "hour").orderBy("log_created", "log_id")
    hour_keys = [*user_keys, "hour", "opening_state"]
    return (
        states.withColumn("hour", time_bucket("log_created"))
        .withColumns(
            {
                "next_state": F.lead("state").over(window),
                "opening_state": F.first("state").over(window),
            }
        )
        .transform(_truncate_at_goal, at_goal, window)
        .groupBy(*hour_keys, "state", "next_state")
        .agg(F.count("*").alias("moves"))
        .groupBy(*hour_keys)
        .agg(
            F.max(at_goal).alias("has_goal"),
            F.collect_list(F.struct("state", "next_state", "moves")).alias("pairs"),
        )
    )


def count_transitions(
    states: DataFrame, keys: Sequence[str], goal: str, dead_end: str
) -> DataFrame:
    """Count the transitions (``moves``) from each ``state`` to each ``next_state`` along users' paths, per ``keys``.

    ``states`` has one row per ``log_id``, with the user, ``log_created`` and ``state``. A path ends at the
    user's first ``goal`` state; if there is none, its last row transitions to the terminal state ``dead_end``.
    """
    window = Window.partitionBy(*keys, USER_KEY).orderBy("hour")
    return (
        _count_hourly_transitions(states, [*keys, USER_KEY], goal)
        .withColumn(
            "after_hour", F.lead("opening_state", default=dead_end).over(window)
        )
        .transform(_truncate_at_goal, F.col("has_goal"), window)
        .select(*keys, "after_hour", F.inline("pairs"))
        .filter(F.col("state") != goal)
        .groupBy(
            *keys, "state", F.coalesce("next_state", "after_hour").alias("next_state")
        )
        .agg(*sums("moves"))
    )
