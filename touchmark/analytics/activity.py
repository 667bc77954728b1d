"""Active user, session and retention metrics.

Each job first reduces the log to distinct days or weeks per user, so a per-user window partition holds at most one
row per calendar day, regardless of the user's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import (
    calendar_periods,
    date_range,
    day,
    elapsed_seconds,
    week_label,
)
from touchmark.functions.measures import ratio, sum_if, sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
    is_user_action,
)
from touchmark.operators.aggregates import (
    count_users,
    get_first_installs,
    aggregate_per_user,
    union_facts,
)
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.sessions import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    merge_spans,
)
from touchmark.operators.windows import running_sum
from touchmark.session import checkpoint
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions

_APP_KEYS = ["advertiser_id", "site_id"]


def active_users(
    spark: SparkSession,
    source: Source,
    grains: tuple[str, ...] = ("day", "week", "month"),
) -> DataFrame:
    """Compute exact user counts, payer counts and revenue per app and period, for all grains in a single scan."""
    activity = read_conversions(spark, source).filter(
        is_clean() & has_type(*ACTIVITY_TYPES) & all_not_null("log_created")
    )
    group_keys = ["grain", "period", *_APP_KEYS]
    user_periods = (
        aggregate_per_user(
            activity.withColumn("date", day("log_created")), ["date", *_APP_KEYS]
        )
        # Repartition by user before exploding by grain, so the exploded rows are not shuffled.
        .repartition(*_APP_KEYS, USER_KEY)
        .select("*", F.inline(calendar_periods("date", grains)))
        .groupBy(*group_keys, USER_KEY)
        .agg(F.max("paid").alias("paid"), *sums("revenues"))
    )
    return to_output_types(count_users(user_periods, group_keys))


def _active_periods(conversions: DataFrame, period: Column) -> DataFrame:
    return (
        conversions.filter(is_user_action() & has_type(*ACTIVITY_TYPES))
        .select(*_APP_KEYS, USER_KEY, period)
        .distinct()
    )


def rolling_active_users(
    spark: SparkSession, source: Source, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling active users and stickiness per app and date.

    ``spans`` are trailing window lengths in days. Stickiness is the shortest window's count divided by the longest's.

    Each active day adds the user to a window's count until the window expires or the user is next active. The
    counts are running sums of these entry and exit deltas, so the cost does not grow with window length.
    """
    if not spans or min(spans) < 1:
        raise ValueError(f"spans must be at least one day long, got {spans}")
    count_cols = {span: f"users_{span}d" for span in sorted(spans)}
    next_active_date = F.lead("date").over(
        Window.partitionBy(*_APP_KEYS, USER_KEY).orderBy("date")
    )
    users_by_gap = (
        _active_periods(
            read_conversions(spark, source), day("log_created").alias("date")
        )
        .withColumn(
            "gap", F.least(F.datediff(next_active_date, "date"), F.lit(max(spans)))
        )
        .groupBy(*_APP_KEYS, "date", "gap")
        .agg(F.count("*").alias("users"))
    )

    def build_delta(span: int, date: Column, user_delta: Column) -> Column:
        return F.struct(
            F.lit(span).alias("span"), date.alias("date"), user_delta.alias("change")
        )

    entries = [build_delta(span, F.col("date"), F.col("users")) for span in count_cols]
    exits = [
        build_delta(
            span, F.date_add("date", F.least("gap", F.lit(span))), -F.col("users")
        )
        for span in count_cols
    ]
    daily_deltas = (
        users_by_gap.select(
            *_APP_KEYS,
            F.col("date").alias("active_on"),
            F.inline(F.array(*entries, *exits)),
        )
        .groupBy(*_APP_KEYS, "date")
        .agg(
            F.max("active_on").alias("active_on"),
            *(
                sum_if(F.col("span") == span, "change").alias(name)
                for span, name in count_cols.items()
            ),
        )
    )

    # Forward-fill the counts until the next date with deltas, stopping at the app's last active day.
    app_window = Window.partitionBy(*_APP_KEYS)
    valid_to = F.least(
        F.date_sub(F.lead("date").over(app_window.orderBy("date")), 1),
        F.max("active_on").over(app_window),
    )
    running_counts = daily_deltas.withColumns(
        {
            "holds_until": valid_to,
            **{
                name: running_sum(name, _APP_KEYS, ["date"])
                for name in count_cols.values()
            },
        }
    )
    return running_counts.filter(F.col("date") <= F.col("holds_until")).select(
        *_APP_KEYS,
        F.explode(date_range("date", "holds_until")).alias("date"),
        *count_cols.values(),
        ratio(count_cols[min(spans)], count_cols[max(spans)]).alias("stickiness"),
    )


def weekly_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, resurrected and churned users per app and week."""
    user_weeks = _active_periods(
        read_conversions(spark, source), week_label("log_created").alias("week")
    )
    user_window = Window.partitionBy(*_APP_KEYS, USER_KEY).orderBy("week")
    following_week = F.date_add("week", 7)
    status = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") == F.date_sub("week", 7), "retained")
        .otherwise("resurrected")
    )
    churn_status = F.when(~F.col("after").eqNullSafe(following_week), "churned")
    status_entries = F.array(
        F.struct("week", status.alias("status")),
        F.struct(following_week.alias("week"), churn_status.alias("status")),
    )
    statuses = ("new", "retained", "resurrected", "churned")
    counts = checkpoint(
        user_weeks.withColumns(
            {
                "before": F.lag("week").over(user_window),
                "after": F.lead("week").over(user_window),
            }
        )
        .select(*_APP_KEYS, F.inline(status_entries))
        .filter(all_not_null("status"))
        .groupBy(*_APP_KEYS, "week")
        .agg(
            *(
                F.count_if(F.col("status") == name).alias(f"{name}_users")
                for name in statuses
            )
        )
    )
    # Exclude the week after the log ends, in which every user would appear to have churned.
    return counts.filter(F.col("week") < counts.agg(F.max("week")).scalar())


def retention_rates(
    spark: SparkSession, source: Source, ages: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Compute day-N retention per app and daily install cohort for each N in ``ages``, including zero rates.

    ``retained_users`` opened the app on day N exactly; ``returning_users`` opened it on day N or later. Ages that
    fall after the end of the log are omitted.
    """
    actions = read_conversions(spark, source).filter(is_user_action())
    cohort_keys = [*_APP_KEYS, "install_date"]
    installs = get_first_installs(actions, *_APP_KEYS).withColumn(
        "install_date", day("installed_at")
    )
    user_days = actions.groupBy(USER_KEY, day("log_created").alias("date")).agg(
        F.max(has_type("open")).alias("opened")
    )
    age_at_open, ages = F.when(
        F.col("opened"), F.datediff("date", "install_date")
    ), sorted(set(ages))
    # Keep users without an install in a null-date cohort, because they are needed to find the log's last date.
    users = (
        user_days.join(installs, USER_KEY, "left")
        .groupBy(USER_KEY, *cohort_keys)
        .agg(
            F.max("date").alias("last_day"),
            F.max(age_at_open).alias("last_age"),
            F.array(*(F.max(age_at_open == n) for n in ages)).alias("opened_at"),
        )
    )
    counts_by_age = (
        F.struct(
            F.lit(n).alias("age_day"),
            F.count("*").alias("cohort_users"),
            F.count_if(F.col("opened_at")[index]).alias("retained_users"),
            F.count_if(F.col("last_age") >= n).alias("returning_users"),
        )
        for index, n in enumerate(ages)
    )
    cohorts = users.groupBy(*cohort_keys).agg(
        F.max("last_day").alias("last_day"), F.array(*counts_by_age).alias("counts")
    )
    cohorts = checkpoint(cohorts)
    return to_output_types(
        cohorts.select(*cohort_keys, F.inline("counts"))
        .filter(
            F.date_add("install_date", F.col("age_day"))
            <= cohorts.agg(F.max("last_day")).scalar()
        )
        .withColumn("retention_rate", ratio("retained_users", "cohort_users"))
    )


def daily_session_stats(
    spark: SparkSession, source: Source, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute session count, duration and revenue per app and session start date. Duplicate rows count once.

    Duplicates cannot change session boundaries, and two distinct ids are enough to identify a multi-action session,
    so only the few rows with nonzero revenue are shuffled by id for deduplication.
    """
    user_keys = [*_APP_KEYS, USER_KEY]
    engagement = read_conversions(spark, source).filter(
        is_user_action() & has_type(*ENGAGEMENT_TYPES)
    )
    revenue = deduplicate_conversions(
        engagement.filter(F.col("revenues_usd") != 0),
        *user_keys,
        "log_created",
        "revenues_usd",
    )
    min_action_count = F.when(F.min("log_id") == F.max("log_id"), 1).otherwise(2)
    spans = union_facts(
        build_activity_spans(
            engagement, user_keys, gap_minutes, least_actions=min_action_count
        ),
        build_activity_spans(
            revenue, user_keys, gap_minutes, revenues=F.sum("revenues_usd")
        ),
    )
    return to_output_types(
        merge_spans(spans, user_keys, gap_minutes)
        .withColumn("seconds", elapsed_seconds("session_start", "session_end"))
        .groupBy(*_APP_KEYS, day("session_start").alias("date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct(USER_KEY).alias("users"),
            F.count_if(F.col("least_actions") == 1).alias("single_action_sessions"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("max_seconds"),
            *sums("revenues"),
        )
    )
