"""Streams that maintain per-user records and update them when events arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.credit import effective_publisher
from touchmark.functions.dates import duration, week_label
from touchmark.functions.measures import sum_or_zero
from touchmark.functions.traffic import (
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    is_payment,
    is_user_action,
)
from touchmark.operators.aggregates import get_earliest_per_user
from touchmark.operators.merges import upsert, upsert_within
from touchmark.operators.sessions import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    merge_spans,
)
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, Tables
from touchmark.streaming.table import CONVERSION_BASE_COLUMNS, StreamTable


class UserSessions(StreamTable):
    """One row per user session, including open sessions. A late action that bridges a gap merges two sessions.

    Sessions are partitioned by end week, so a batch can prune those that ended well before its earliest action.
    """

    logs = {"log_conversions": (*CONVERSION_BASE_COLUMNS, USER_KEY)}

    def select(self, logs: Tables) -> DataFrame:
        engagement = logs["log_conversions"].filter(
            is_user_action() & has_type(*ENGAGEMENT_TYPES)
        )
        return engagement.select(USER_KEY, "log_created", "revenues_usd")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        min_week = batch_df.agg(
            week_label(F.min("log_created") - duration(minutes=SESSION_GAP_MINUTES))
        ).scalar()
        spans = build_activity_spans(
            batch_df,
            [USER_KEY],
            actions=F.count("*"),
            revenues=sum_or_zero("revenues_usd"),
        )
        keys = [USER_KEY, "session_start"]
        partition_filter = F.col("week") >= min_week
        upsert_within(
            self.stored("sessions"),
            spans,
            keys,
            self._combine,
            batch_id,
            partition_filter,
        )

    @staticmethod
    def _combine(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, [USER_KEY]).withColumn(
            "week", week_label("session_end")
        )

    def read(self) -> DataFrame:
        return to_output_types(self.stored("sessions").read().drop("week"))


class FirstPurchases(StreamTable):
    """Each user's earliest payment, with the publisher that the user was attributed to at the time."""

    logs = {
        "log_conversions": (
            *CONVERSION_BASE_COLUMNS,
            USER_KEY,
            "log_id",
            "install_publisher_id",
            "reengagement_publisher_id",
        )
    }

    def select(self, logs: Tables) -> DataFrame:
        payments = logs["log_conversions"].filter(is_user_action() & is_payment())
        publisher = effective_publisher().alias("publisher_id")
        return payments.select(
            USER_KEY,
            "log_created",
            "log_id",
            "advertiser_id",
            publisher,
            "revenues_usd",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.stored("purchases"), batch_df, USER_KEY, self._combine, batch_id)

    @staticmethod
    def _combine(payments: DataFrame) -> DataFrame:
        first_payments = get_earliest_per_user(
            payments, "advertiser_id", "publisher_id", "revenues_usd"
        )
        return first_payments.withColumn("week", week_label("log_created"))

    def read(self) -> DataFrame:
        purchases = self.stored("purchases").read()
        return to_output_types(
            purchases,
            USER_KEY,
            "log_id",
            "advertiser_id",
            "publisher_id",
            "log_created",
            "revenues_usd",
        )


def stream_user_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log through :class:`UserSessions`, and return the sessions."""
    return UserSessions(spark, output).replay(source)


def stream_first_purchases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log through :class:`FirstPurchases`, and return each user's first payment."""
    return FirstPurchases(spark, output).replay(source)
