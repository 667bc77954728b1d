"""Streaming aggregations: daily users, cohort value, hourly campaign totals and click flood alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import day, hour_start, week_label
from touchmark.functions.measures import or_default
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
    is_payment,
    is_production,
)
from touchmark.operators.aggregates import union_facts
from touchmark.operators.lookups import with_site_name
from touchmark.operators.merges import merge_totals, merge_user_totals
from touchmark.operators.windows import running_sum
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, Tables, open_tables
from touchmark.streaming.table import (
    CONVERSION_BASE_COLUMNS,
    TOUCH_BASE_COLUMNS,
    StreamTable,
)

FLOOD_CLICK_THRESHOLD = 20
FLOOD_WINDOW = "10 minutes"
FLOOD_SLIDE = "5 minutes"


class DailyRevenue(StreamTable):
    """Exact user and payer counts and revenue per day, app and install publisher. ``dimensions`` supplies app names."""

    logs = {
        "log_conversions": (
            *CONVERSION_BASE_COLUMNS,
            USER_KEY,
            "site_id",
            "install_publisher_id",
        )
    }
    _keys = ("date", "advertiser_id", "site_id", "install_publisher_id")

    def __init__(
        self, spark: SparkSession, dimensions: Source, output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self._dimensions = dimensions

    def select(self, logs: Tables) -> DataFrame:
        return (
            logs["log_conversions"]
            .filter(
                is_clean() & has_type(*ACTIVITY_TYPES) & all_not_null("log_created")
            )
            .withColumns(
                {
                    "week": week_label("log_created"),
                    "date": day("log_created"),
                    "paid": is_payment(),
                }
            )
            .select(
                "week",
                *self._keys,
                USER_KEY,
                "paid",
                F.col("revenues_usd").alias("revenues"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_user_totals(
            self.stored("totals", "date"),
            self.stored("sightings"),
            batch_df,
            ["revenues"],
            batch_id,
        )

    def read(self) -> DataFrame:
        # Join app names at read time so that historical rows show a renamed app's current name.
        enriched_df = with_site_name(
            self.stored("totals", "date").read(),
            open_tables(self.spark, self._dimensions),
        )
        return to_output_types(
            enriched_df, *self._keys, "site_name", "users", "payers", "revenues"
        )


class CohortValue(StreamTable):
    """Exact user counts, installs and cumulative revenue per app, install date and cohort age.

    Totals are partitioned by install week, so each cohort is in a single partition and a late row updates both its
    own day and the cohort's later days. The much larger user deduplication state is partitioned by the week in which
    the cohort reaches each age, so a batch reads only recent state partitions, however old its cohorts are.
    """

    logs = {
        "log_conversions": (
            *CONVERSION_BASE_COLUMNS,
            USER_KEY,
            "site_id",
            "install_created",
            "install_interval_day",
            "installs",
        )
    }
    _cohort = ("advertiser_id", "site_id", "install_date")

    def select(self, logs: Tables) -> DataFrame:
        activity_epoch_day = F.unix_date("install_date").cast("bigint") + F.col(
            "install_interval_day"
        )
        return (
            logs["log_conversions"]
            .filter(
                is_clean() & all_not_null("install_created", "install_interval_day")
            )
            .withColumn("install_date", day("install_created"))
            .select(
                week_label("install_created").alias("week"),
                F.floor(activity_epoch_day / 7).alias("age_week"),
                *self._cohort,
                "install_interval_day",
                USER_KEY,
                is_payment().alias("paid"),
                or_default("installs", 0).alias("installs"),
                or_default("revenues_usd", 0).alias("revenues"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = self.stored("totals")
        user_state = self.stored("sightings", "age_week")
        merge_user_totals(
            totals,
            user_state,
            batch_df,
            ["installs", "revenues"],
            batch_id,
            self._accumulate,
        )

    def _accumulate(self, cohorts: DataFrame) -> DataFrame:
        return cohorts.withColumn(
            "revenues_cum",
            running_sum("revenues", self._cohort, ["install_interval_day"]),
        )

    def read(self) -> DataFrame:
        return to_output_types(
            self.stored("totals").read().drop("week", "age_week", "payers")
        )


class HourlyCampaignTotals(StreamTable):
    """Clicks, installs, spend and revenue per hour and campaign, from the union of the touch and conversion streams."""

    logs = {
        "log_attributables": (*TOUCH_BASE_COLUMNS, "campaign_id", "clicks", "costs"),
        "log_conversions": (
            *CONVERSION_BASE_COLUMNS,
            "campaign_id",
            "installs",
            "costs",
        ),
    }
    _measures = ("clicks", "installs", "costs", "revenues")

    def select(self, logs: Tables) -> DataFrame:
        keys = [
            hour_start("log_created").alias("hour_start"),
            "advertiser_id",
            "campaign_id",
        ]
        clicks = logs["log_attributables"].filter(
            is_production() & has_type("click") & all_not_null("log_created")
        )
        conversions = logs["log_conversions"].filter(
            is_clean() & all_not_null("log_created")
        )
        return union_facts(
            clicks.select(*keys, "clicks", "costs"),
            conversions.select(
                *keys, "installs", "costs", F.col("revenues_usd").alias("revenues")
            ),
        ).withColumns(
            {
                "date": day("hour_start"),
                **{name: or_default(name, 0) for name in self._measures},
            }
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_totals(self.stored("totals", "date"), batch_df, self._measures, batch_id)

    def read(self) -> DataFrame:
        return to_output_types(self.stored("totals", "date").read().drop("date"))


class ClickFloodAlerts(StreamTable):
    """One alert per app, publisher and sliding ten-minute window with at least ``threshold`` clicks.

    A late click can push any window over the threshold, so the totals for all windows are retained in ``windows``.
    Monitoring reads the small ``alerts`` table.
    """

    logs = {
        "log_attributables": (
            *TOUCH_BASE_COLUMNS,
            "site_id",
            "publisher_id",
            "clicks",
            "costs",
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        threshold: int = FLOOD_CLICK_THRESHOLD,
    ) -> None:
        super().__init__(spark, output)
        self.threshold = threshold

    def select(self, logs: Tables) -> DataFrame:
        return (
            logs["log_attributables"]
            .filter(
                is_production()
                & has_type("click")
                & all_not_null("site_id", "publisher_id", "log_created")
            )
            .select(
                "site_id",
                "publisher_id",
                F.window("log_created", FLOOD_WINDOW, FLOOD_SLIDE)["start"].alias(
                    "window_start"
                ),
                *(or_default(name, 0).alias(name) for name in ("clicks", "costs")),
            )
            .withColumn("date", day("window_start"))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = self.stored("windows", "date")
        alerts = self.stored("alerts", "date")
        merge_totals(windows, batch_df, ["clicks", "costs"], batch_id)
        is_flood = F.col("clicks") >= self.threshold
        if alerts.notes.get("threshold") == self.threshold:
            partitions = windows.partitions_of(batch_df)
            alerts.replace_partitions(
                windows.read(partitions).filter(is_flood),
                partitions,
                threshold=self.threshold,
            )
        else:
            alerts.replace(windows.read().filter(is_flood), threshold=self.threshold)

    def read(self) -> DataFrame:
        return to_output_types(self.stored("alerts", "date").read().drop("date"))


def stream_dau_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log through :class:`DailyRevenue`, and return the daily table."""
    return DailyRevenue(spark, source, output).replay(source)


def stream_cohort_value(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log through :class:`CohortValue`, and return the cohort table."""
    return CohortValue(spark, output).replay(source)


def stream_campaign_hours(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay touches and conversions through :class:`HourlyCampaignTotals`, and return the hourly table."""
    return HourlyCampaignTotals(spark, output).replay(source)


def stream_click_floods(
    spark: SparkSession,
    source: Source,
    threshold: int = FLOOD_CLICK_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Replay the touches through :class:`ClickFloodAlerts`, and return the alerts."""
    return ClickFloodAlerts(spark, output, threshold).replay(source)
