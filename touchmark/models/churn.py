"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import HOLDOUT_START
from touchmark.functions.dates import day
from touchmark.functions.measures import sum_if
from touchmark.functions.traffic import USER_KEY, is_payment, is_user_action
from touchmark.models.fitting import log_scale, score_with_glm, train_glm
from touchmark.operators.filters import filter_by_date_range
from touchmark.params import parse_date
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.tables import Source, read_conversions


def _build_feature_snapshots(
    conversions: DataFrame, cutoff: date, days: int
) -> DataFrame:
    """Build features and churn labels for recently active users, as of ``cutoff`` and as of ``days`` earlier."""
    horizon = timedelta(days)
    daily_activity = (
        filter_by_date_range(conversions, "log_created", None, cutoff + horizon)
        .filter(is_user_action())
        .groupBy(USER_KEY, day("log_created").alias("date"))
        .agg(
            F.count("*").alias("actions"),
            F.max(is_payment()).alias("paid"),
            F.min(day("install_created")).alias("install_date"),
        )
    )
    days_ago = F.datediff("as_of", "date")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, days)
    in_label_window = days_ago.between(1 - days, 0)
    features = {
        "idle_days": log_scale(F.min(F.when(is_past, days_ago))),
        "known_days": log_scale(F.max(days_ago)),
        "install_age": log_scale(
            F.max(F.when(is_past, F.datediff("as_of", "install_date")))
        ),
        "active_days": log_scale(F.count_if(is_past)),
        "recent_days": log_scale(F.count_if(is_recent)),
        "latest_days": log_scale(F.count_if(days_ago.between(1, days // 2))),
        "recent_actions": log_scale(sum_if(is_recent, "actions")),
        "has_paid": F.count_if(is_past & F.col("paid")) > 0,
    }
    return checkpoint(
        daily_activity.withColumn("as_of", F.explode(F.lit([cutoff - horizon, cutoff])))
        .groupBy(USER_KEY, "as_of")
        .agg(
            (F.count_if(in_label_window) == 0).alias("churned"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(F.col("recent_days") > 0)
    )


def churn_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: date | str = HOLDOUT_START,
    days: int = 14,
    output: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict the probability that a user active in the ``days`` before ``cutoff`` is inactive in the ``days`` after.

    A logistic regression is trained on the snapshot from ``days`` earlier, whose labels are known by the cutoff.
    The returned ``churned`` column is the observed outcome and does not affect the scores.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    cutoff = parse_date(cutoff)
    model_path = resolve_output_dir(spark, output, "churn_model")
    snapshots = _build_feature_snapshots(read_conversions(spark, source), cutoff, days)
    feature_columns = snapshots.drop(USER_KEY, "as_of", "churned").columns
    if train:
        train_glm(
            snapshots.filter(F.col("as_of") < cutoff),
            feature_columns,
            "churned",
            "binomial",
            model_path,
        )
    predictions = score_with_glm(
        snapshots.filter(F.col("as_of") == cutoff), feature_columns, model_path
    )
    return predictions.select(USER_KEY, "churned", F.col("prediction").alias("score"))
