"""Deduplicated streaming ingestion of raw conversions and of attribution links joined to their installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.credit import is_assist
from touchmark.functions.dates import day, duration, week_label
from touchmark.functions.traffic import all_not_null, is_attributable
from touchmark.operators.merges import (
    insert_if_absent,
    has_batch,
    read_merge_candidates,
)
from touchmark.session import checkpoint
from touchmark.sources.schemas import LOG_DATE, LOG_SORT_COLUMNS, SCHEMAS
from touchmark.sources.tables import Source, Tables
from touchmark.streaming.table import StreamTable

# Conversions received more than this many hours after their event time are routed to the side table.
LATE_AFTER_HOURS = 72

# Join tolerance, in either direction, between the conversion time on a link and on the conversion itself.
MATCH_WITHIN_HOURS = 24

MAIN = "main"


class ConversionIngest(StreamTable):
    """Ingest conversions exactly once: on-time rows into ``main``, partitioned by day, and the rest into ``side``."""

    logs = {"log_conversions": SCHEMAS["log_conversions"].names}

    def select(self, logs: Tables) -> DataFrame:
        is_late = F.col("log_received") > F.col("log_created") + duration(
            hours=LATE_AFTER_HOURS
        )
        route = (
            F.when(~all_not_null("log_created"), "no_time")
            .when(is_late, "late")
            .otherwise(MAIN)
        )
        return logs["log_conversions"].withColumn("route", route)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        main_df = batch_df.filter(F.col("route") == MAIN).withColumn(
            LOG_DATE, day("log_created")
        )
        side_df = batch_df.filter(F.col("route") != MAIN).withColumn(
            "week", week_label("log_received")
        )
        insert_if_absent(
            self.stored(MAIN, LOG_DATE, LOG_SORT_COLUMNS), main_df, ["log_id"]
        )
        insert_if_absent(self.stored("side"), side_df, ["log_id"])

    def read(self) -> DataFrame:
        columns = ["log_id", "advertiser_id", "log_created", "log_received", "route"]
        main_df = self.stored(MAIN, LOG_DATE).read()
        side_df = self.stored("side").read()
        return main_df.select(*columns).unionByName(side_df.select(*columns))


class AssistedInstalls(StreamTable):
    """Join attribution links to installs, emitting each publisher and its assist flag once both sides have arrived.

    Both sides are buffered in the ``arrivals`` table, partitioned by conversion week. Each batch reruns the join on
    the weeks within the join tolerance of its timestamps, so the two sides can arrive in either order.
    """

    logs = {
        "log_attributions": SCHEMAS["log_attributions"].names,
        "log_conversions": (
            "log_id",
            "advertiser_id",
            "log_created",
            "log_status",
            "debug_mode",
            "is_reengagement",
        ),
    }

    def select(self, logs: Tables) -> DataFrame:
        links = (
            logs["log_attributions"]
            .filter(F.col("conversion_type") == "install")
            .withColumnRenamed("conversion_created", "time")
            .withColumn("is_link", F.lit(True))
        )
        conversions = (
            logs["log_conversions"]
            .filter(is_attributable())
            .withColumnsRenamed({"log_id": "conversion_id", "log_created": "time"})
            .withColumn("is_link", F.lit(False))
        )
        common_columns = ["conversion_id", "advertiser_id", "time"]
        return (
            links.unionByName(conversions, allowMissingColumns=True)
            .filter(all_not_null(*common_columns))
            .select(
                "is_link",
                *common_columns,
                "publisher_id",
                "attributed_publisher_id",
                week_label("time").alias("week"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = self.stored("arrivals")
        if not has_batch(arrivals, batch_id):
            arrivals.append(batch_df, batch=batch_id)

        min_time, max_time = (
            F.col("time") + duration(hours=sign * MATCH_WITHIN_HOURS)
            for sign in (-1, 1)
        )
        min_week = week_label(min_time)
        max_week = week_label(max_time)
        candidate_weeks = F.when(min_week == max_week, F.array(min_week)).otherwise(
            F.array(min_week, max_week)
        )
        candidates = read_merge_candidates(
            arrivals,
            batch_df.withColumn("week", F.explode(candidate_weeks)),
            "conversion_id",
        )
        join_keys = ["conversion_id", "advertiser_id"]
        links = candidates.filter("is_link").distinct()
        conversions = (
            candidates.filter(~F.col("is_link"))
            .groupBy(*join_keys)
            .agg(F.max("time").alias("log_created"))
        )
        dedup_keys = ["conversion_id", "publisher_id", "attributed_publisher_id"]
        matches = (
            links.join(conversions, join_keys)
            .filter(F.col("log_created").between(min_time, max_time))
            .select(
                *dedup_keys,
                "advertiser_id",
                "log_created",
                is_assist().alias("is_assist"),
            )
            .withColumn("week", week_label("log_created"))
        )
        insert_if_absent(self.stored("matches"), checkpoint(matches), dedup_keys)

    def read(self) -> DataFrame:
        return self.stored("matches").read().drop("week")


def stream_conversion_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log through :class:`ConversionIngest`, and return every stored conversion with its route."""
    return ConversionIngest(spark, output).replay(source)


def stream_assisted_installs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay links and conversions through :class:`AssistedInstalls`, and return the matches."""
    return AssistedInstalls(spark, output).replay(source)
