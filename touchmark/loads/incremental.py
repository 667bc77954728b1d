"""Tables that are updated incrementally, without reprocessing earlier batches.

Each table tracks its last applied batch, so replays are ignored. A batch ID must therefore always refer to the same
rows, and later arrivals need a higher ID. ``catch_up`` splits a growing log into such batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import BATCH_CUTOFFS
from touchmark.functions.dates import day, week_label
from touchmark.functions.measures import sums_or_zero
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
    is_payment,
    is_user_action,
)
from touchmark.operators.filters import build_batch_predicates, deduplicate_conversions
from touchmark.operators.merges import merge_user_totals, upsert
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.schemas import to_output_types
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import Source, read_conversions

_MIN_TIMESTAMP = "0001-01-01"


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


class _Watermark(NamedTuple):
    """A log position covering everything received before ``time``, plus the ``rows`` received exactly at ``time``."""

    time: Column
    rows: DataFrame


class IncrementalTable(ABC):
    """A table built incrementally from the conversion log, which is appended in ``log_received`` order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._marks = StoredTable(spark, f"{path}/marks")

    @abstractmethod
    def apply(
        self, conversions: DataFrame, batch_id: int, label: int | None = None
    ) -> None:
        """Merge one batch of conversions, tagging changed rows with ``label``, which defaults to ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table, where ``last_batch`` is the label of the last batch that changed each row."""

    def unseen(self, conversions: DataFrame, processed_df: DataFrame) -> DataFrame:
        """Return the conversions at the watermark timestamp that have not been processed yet."""
        return conversions.exceptAll(processed_df)

    def catch_up(
        self, conversions: DataFrame, cutoffs: Sequence[date | str] = ()
    ) -> DataFrame:
        """Apply the rows added to the log since the last run, and return the table.

        Each cutoff date starts a new period, and each period with new rows becomes one batch, labelled with the
        period's number. A batch's watermark is saved before the batch is applied, so an interrupted batch is retried
        with the same rows, even if the log has since grown.
        """
        received_at = F.col("log_received")
        new_rows = conversions
        if self._marks.version is not None:
            self._apply_last_marked(conversions)
            new_rows = self._after(conversions, self._mark(self._marks.version.number))
        periods = enumerate(build_batch_predicates("log_received", cutoffs), start=1)
        period = F.coalesce(
            *(F.when(is_in_period, number) for number, is_in_period in periods)
        )
        batch_ends = sorted(
            new_rows.groupBy(period.alias("period"))
            .agg(F.max(received_at).cast("string"))
            .collect()
        )
        # Apply an initial batch even if the log is empty, so that the table is created.
        for label, end_time in (
            batch_ends if batch_ends or self._marks.version else [(1, _MIN_TIMESTAMP)]
        ):
            self._marks.replace(
                conversions.filter(received_at == _timestamp_literal(end_time)),
                until=end_time,
                label=label,
            )
            self._apply_last_marked(conversions)
        return self.read()

    def _mark(self, batch_id: int) -> _Watermark:
        version = self._marks.load_version(batch_id)
        return _Watermark(
            _timestamp_literal(version.notes["until"]),
            self._marks.read_folders(version.folders, version.schema),
        )

    def _after(self, conversions: DataFrame, watermark: _Watermark) -> DataFrame:
        received_at = F.col("log_received")
        new_boundary_rows = self.unseen(
            conversions.filter(received_at == watermark.time), watermark.rows
        )
        return conversions.filter(received_at > watermark.time).unionByName(
            checkpoint(new_boundary_rows)
        )

    def _apply_last_marked(self, conversions: DataFrame) -> None:
        batch_id = self._marks.version.number
        watermark = self._mark(batch_id)
        rows = conversions.filter(F.col("log_received") < watermark.time).unionByName(
            watermark.rows
        )
        self.apply(
            self._after(rows, self._mark(batch_id - 1)) if batch_id > 1 else rows,
            batch_id,
            self._marks.notes["label"],
        )


class DailyUsersTable(IncrementalTable):
    """Exact user counts, payer counts and revenue per day and app. A batch overwrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.totals = StoredTable(spark, f"{path}/totals", partition_by="date")
        self.sightings = StoredTable(spark, f"{path}/sightings", partition_by="week")

    def apply(
        self, conversions: DataFrame, batch_id: int, label: int | None = None
    ) -> None:
        activity = conversions.filter(
            is_clean() & has_type(*ACTIVITY_TYPES) & all_not_null("log_created")
        ).select(
            week_label("log_created").alias("week"),
            day("log_created").alias("date"),
            "advertiser_id",
            "site_id",
            USER_KEY,
            is_payment().alias("paid"),
            F.col("revenues_usd").alias("revenues"),
        )

        def with_last_batch(daily_totals: DataFrame) -> DataFrame:
            return daily_totals.withColumn(
                "last_batch", F.lit(label or batch_id).cast("bigint")
            )

        merge_user_totals(
            self.totals,
            self.sightings,
            activity,
            ["revenues"],
            batch_id,
            with_last_batch,
        )

    def read(self) -> DataFrame:
        return to_output_types(self.totals.read().drop("week"))


class UserProfileTable(IncrementalTable):
    """One row per user: first and last activity, lifetime revenue, and latest device and country.

    Profiles are partitioned by week of last activity, so a batch neither reads nor writes unaffected partitions.
    Conversions are deduplicated within a batch, and ``catch_up`` excludes their duplicates from later batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.profiles = StoredTable(spark, path, partition_by="week")

    def unseen(self, conversions: DataFrame, processed_df: DataFrame) -> DataFrame:
        return conversions.join(processed_df, "log_id", "left_anti")

    def apply(
        self, conversions: DataFrame, batch_id: int, label: int | None = None
    ) -> None:
        detail_columns = ["log_created", "device_type", "country_code"]
        updates = deduplicate_conversions(
            conversions.filter(is_user_action()),
            USER_KEY,
            "revenues_usd",
            *detail_columns,
        ).select(
            USER_KEY,
            F.col("log_created").alias("first_seen"),
            F.struct("log_created", "log_id", "device_type", "country_code").alias(
                "latest"
            ),
            F.lit(1).alias("actions"),
            F.col("revenues_usd").alias("revenues"),
            F.lit(label or batch_id).cast("bigint").alias("last_batch"),
        )
        upsert(self.profiles, updates, USER_KEY, self._combine, batch_id)

    @staticmethod
    def _combine(partial_profiles: DataFrame) -> DataFrame:
        return (
            partial_profiles.groupBy(USER_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("latest").alias("latest"),
                *sums_or_zero("actions", "revenues"),
                F.max("last_batch").alias("last_batch"),
            )
            .withColumn("week", week_label("latest.log_created"))
        )

    def read(self) -> DataFrame:
        return to_output_types(
            self.profiles.read(),
            USER_KEY,
            "first_seen",
            F.col("latest.log_created").alias("last_seen"),
            "actions",
            "revenues",
            "latest.device_type",
            "latest.country_code",
            "last_batch",
        )


def incremental_dau_refresh(
    spark: SparkSession,
    source: Source,
    cutoffs: Sequence[date | str] = BATCH_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Update a :class:`DailyUsersTable` from the log in arrival order, starting a batch on each cutoff date."""
    table = DailyUsersTable(spark, resolve_output_dir(spark, output, "daily_users"))
    return table.catch_up(read_conversions(spark, source), cutoffs)


def user_profile_upsert(
    spark: SparkSession,
    source: Source,
    cutoffs: Sequence[date | str] = BATCH_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Update a :class:`UserProfileTable` from the log in arrival order, starting a batch on each cutoff date."""
    table = UserProfileTable(spark, resolve_output_dir(spark, output, "user_profiles"))
    return table.catch_up(read_conversions(spark, source), cutoffs)
