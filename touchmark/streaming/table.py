"""Base class for streaming into versioned tables, either live or as a historical backfill."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchmark.defaults import BATCH_CUTOFFS
from touchmark.operators.filters import build_batch_predicates
from touchmark.session import resolve_output_dir
from touchmark.sources.files import HadoopDirectory
from touchmark.sources.schemas import SCHEMAS
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import Source, Tables, open_tables

# The column that best approximates a row's arrival time in each log.
ARRIVAL_TIME_COLUMNS = {
    "log_conversions": "log_received",
    "log_attributables": "log_created",
    "log_attributions": "conversion_created",
}

# Touch and conversion columns that most streams read in addition to their own keys and measures.
TOUCH_BASE_COLUMNS = (
    "advertiser_id",
    "log_created",
    "log_type",
    "debug_mode",
    "test_profile_id",
)
CONVERSION_BASE_COLUMNS = (*TOUCH_BASE_COLUMNS, "log_status", "revenues_usd")


class StreamTable(ABC):
    """A table updated incrementally from the Parquet files that land in ``<landing>/<log>.parquet/``.

    The tables and the streaming checkpoint are stored together under ``output``. A new instance on the same directory
    resumes from the checkpoint without losing or duplicating rows, regardless of where the previous run stopped.

    Attributes:
        logs: The input log names, each mapped to the columns required in its files.
    """

    logs: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.output = resolve_output_dir(spark, output, "stream")

    @abstractmethod
    def select(self, logs: Tables) -> DataFrame:
        """Filter and project the streams in ``logs`` into the single stream passed to :meth:`merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored tables. Must be idempotent, as Spark retries it after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last merged batch."""

    def stored(
        self, name: str, partition_by: str = "week", sort_by: Sequence[str] = ()
    ) -> StoredTable:
        """Open one of this stream's tables at its latest version."""
        return StoredTable(
            self.spark, f"{self.output}/{name}", partition_by, sort_by=sort_by
        )

    def stored_tables(self) -> list[StoredTable]:
        """Return all tables that the stream has written, for example to compact them between runs."""
        tables = (
            StoredTable(self.spark, f"{self.output}/{name}")
            for name in HadoopDirectory(self.spark, self.output).names()
        )
        return [table for table in tables if table.version is not None]

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query that reads from ``landing_dir``.

        Args:
            landing_dir: The directory where each log's files land. Files must appear atomically.
            every: A trigger interval such as ``"5 minutes"``. If omitted, process the available files and stop.
            max_files: The maximum number of files per log in one micro-batch. Defaults to all pending files.
        """
        if (
            not HadoopDirectory(self.spark, self.output).exists("checkpoint")
            and self.stored_tables()
        ):
            raise FileNotFoundError(
                f"{self.output} has lost its checkpoint; starting anew would count rows twice"
            )

        def read_stream(log: str) -> DataFrame:
            reader = self.spark.readStream.schema(SCHEMAS[log]).option(
                "recursiveFileLookup", True
            )
            if max_files is not None:
                reader = reader.option("maxFilesPerTrigger", max_files)
            return reader.parquet(f"{landing_dir}/{log}.parquet").select(
                *self.logs[log]
            )

        writer = self.select(
            {log: read_stream(log) for log in self.logs}
        ).writeStream.foreachBatch(self.merge)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Merge the files that have landed since the last run, then stop."""
        self.start(landing_dir, max_files=max_files).awaitTermination()

    def replay(
        self, source: Source, cutoffs: Sequence[date | str] = BATCH_CUTOFFS
    ) -> DataFrame:
        """Backfill a new stream from stored logs, and return the result.

        Historical data is moved to ``output/landing`` one period at a time, in arrival order, so each batch affects
        few partitions. The stream stops after each period and resumes from its checkpoint. It can continue with live
        files after the backfill.
        """
        output_dir = HadoopDirectory(self.spark, self.output)
        tables = open_tables(self.spark, source)
        if output_dir.names():
            raise FileExistsError(
                f"{self.output} is not empty; a replay into it could count rows twice"
            )
        for log, columns in self.logs.items():
            predicates = build_batch_predicates(ARRIVAL_TIME_COLUMNS[log], cutoffs)
            period = F.coalesce(
                *(
                    F.when(is_in_period, index)
                    for index, is_in_period in enumerate(predicates)
                )
            )
            history = tables[log].select(*columns, period.alias("period"))
            history.write.partitionBy("period").parquet(f"{self.output}/waiting/{log}")
        for index in range(len(cutoffs) + 1):
            for log in self.logs:
                staging_path = f"waiting/{log}/period={index}"
                landing_path = f"landing/{log}.parquet/period={index}"
                if output_dir.exists(staging_path):
                    output_dir.move(staging_path, landing_path)
                else:
                    # An empty file still triggers a batch, so the tables are created even if the log has no rows.
                    tables[log].filter(F.lit(False)).write.parquet(
                        f"{self.output}/{landing_path}"
                    )
            self.catch_up(f"{self.output}/landing")
        return self.read()
