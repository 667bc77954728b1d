"""Predict payments and revenue in the rest of a user's first month from their early activity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import HOLDOUT_START, REPORT_WINDOW
from touchmark.functions.dates import (
    HOUR_SECONDS,
    day,
    duration,
    elapsed_seconds,
    midnight,
)
from touchmark.functions.measures import sum_if
from touchmark.functions.traffic import USER_KEY, has_type, is_payment, is_user_action
from touchmark.models.fitting import log_scale, score_with_glm, train_glm
from touchmark.operators.aggregates import get_first_installs
from touchmark.operators.skew import salted_join
from touchmark.params import parse_date
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions

PAYER_FEATURE_HOURS = 72
LTV_FEATURE_HOURS = 168
OUTCOME_HORIZON_HOURS = 720

# Event types that indicate a new user's progress or purchase intent.
_FEATURE_EVENTS = ("registration", "tutorial_complete", "level_achieved", "add_to_cart")

_NON_FEATURE_COLUMNS = (USER_KEY, "held_out", "pays_later", "later_revenues")


@dataclass(frozen=True)
class OutlierCaps:
    """Upper bounds that keep extreme outliers, such as cloned devices, from dominating training.

    No users or rows are dropped, and reported outcomes are never clipped. Use ``math.inf`` to disable a cap.

    Attributes:
        count: Cap on each action count feature.
        dollars: Cap on the early spend feature.
        revenue_multiple: Cap on the revenue label in training, as a multiple of the 90th percentile among payers.
    """

    count: float = 50
    dollars: float = 500
    revenue_multiple: float = 20


def _within_hours_of_install(hours: int) -> Column:
    return F.col("log_created") < F.col("installed_at") + duration(hours=hours)


def _early_feature_aggregates(hours: int, caps: OutlierCaps) -> dict[str, Column]:
    """Return feature aggregations over a user's actions in the first ``hours`` after install."""
    in_feature_window = _within_hours_of_install(hours)
    count_conditions = {
        "opens": has_type("open"),
        "events": has_type("event"),
        "payments": is_payment(),
        "recent_actions": ~_within_hours_of_install(hours // 2),
        **{event: F.col("event_type") == event for event in _FEATURE_EVENTS},
    }
    normalized_age = F.greatest(
        elapsed_seconds("installed_at", "log_created"), F.lit(0)
    ) / (hours * HOUR_SECONDS)
    return {
        **{
            name: log_scale(F.count_if(in_feature_window & condition), caps.count)
            for name, condition in count_conditions.items()
        },
        "has_paid": F.max(in_feature_window & is_payment()),
        "spent": log_scale(sum_if(in_feature_window, "revenues_usd"), caps.dollars),
        "last_age": F.max(F.when(in_feature_window, normalized_age)),
        "is_organic": F.max(F.col("install_publisher_id") == 0),
    }


def _build_user_dataset(
    conversions: DataFrame,
    hours: int,
    holdout_start: date | str,
    last_install: date | str,
    caps: OutlierCaps,
) -> DataFrame:
    """Build one row per user with ``held_out``, features from their first ``hours`` and labels from later activity."""
    is_held_out = F.col("installed_at") >= midnight(parse_date(holdout_start))
    actions = conversions.filter(is_user_action())
    installs = get_first_installs(actions, "install_publisher_id").filter(
        day("installed_at") <= parse_date(last_install)
    )
    in_label_window = ~_within_hours_of_install(hours)
    return checkpoint(
        salted_join(
            actions.select(
                USER_KEY, "log_created", "log_type", "event_type", "revenues_usd"
            ),
            installs,
            [USER_KEY],
        )
        .filter(_within_hours_of_install(OUTCOME_HORIZON_HOURS))
        .groupBy(USER_KEY, is_held_out.alias("held_out"))
        .agg(
            (F.count_if(in_label_window & is_payment()) > 0).alias("pays_later"),
            sum_if(in_label_window, "revenues_usd").alias("later_revenues"),
            *(
                feature.alias(name)
                for name, feature in _early_feature_aggregates(hours, caps).items()
            ),
        )
    )


def _cap_later_revenues(users: DataFrame, multiple: float) -> DataFrame:
    revenues = F.col("later_revenues")
    payer_revenues = users.filter(revenues > 0).select(
        F.ceil(revenues).alias("dollars")
    )
    [p90_revenue] = payer_revenues.agg(F.percentile_approx("dollars", 0.9)).first()
    return users.withColumn(
        "later_revenues", F.least(revenues, F.lit(p90_revenue) * multiple)
    )


def payer_prediction(
    spark: SparkSession,
    source: Source,
    holdout_start: date | str = HOLDOUT_START,
    last_install: date | str = REPORT_WINDOW.end,
    output: str | None = None,
    train: bool = True,
    caps: OutlierCaps = OutlierCaps(),
) -> DataFrame:
    """Predict each user's probability of paying later in their first month, from their first three days.

    A logistic regression is trained on users who installed before ``holdout_start``.
    """
    users = _build_user_dataset(
        read_conversions(spark, source),
        PAYER_FEATURE_HOURS,
        holdout_start,
        last_install,
        caps,
    )
    model_path = resolve_output_dir(spark, output, "payer_model")
    feature_columns = users.drop(*_NON_FEATURE_COLUMNS).columns
    if train:
        train_glm(
            users.filter(~F.col("held_out")),
            feature_columns,
            "pays_later",
            "binomial",
            model_path,
        )
    predictions = score_with_glm(users, feature_columns, model_path)
    return predictions.select(
        USER_KEY, "held_out", "pays_later", F.col("prediction").alias("score")
    )


def ltv_prediction(
    spark: SparkSession,
    source: Source,
    holdout_start: date | str = HOLDOUT_START,
    last_install: date | str = REPORT_WINDOW.end,
    output: str | None = None,
    train: bool = True,
    caps: OutlierCaps = OutlierCaps(),
) -> DataFrame:
    """Predict each user's revenue in the rest of their first month, from their first week.

    A Poisson regression is trained on users who installed before ``holdout_start``. It suits a target that is mostly
    zero, and its predictions are never negative.
    """
    users = _build_user_dataset(
        read_conversions(spark, source),
        LTV_FEATURE_HOURS,
        holdout_start,
        last_install,
        caps,
    )
    model_path = resolve_output_dir(spark, output, "value_model")
    feature_columns = users.drop(*_NON_FEATURE_COLUMNS).columns
    if train:
        training_df = _cap_later_revenues(
            users.filter(~F.col("held_out")), caps.revenue_multiple
        )
        train_glm(training_df, feature_columns, "later_revenues", "poisson", model_path)
    predictions = score_with_glm(users, feature_columns, model_path)
    return to_output_types(
        predictions,
        USER_KEY,
        "held_out",
        "later_revenues",
        F.col("prediction").alias("predicted"),
    )
