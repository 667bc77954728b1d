"""Refresh published reports without exposing partial results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, timedelta

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchmark.params import DateWindow, ReportParams
from touchmark.plans import Report
from touchmark.session import resolve_output_dir
from touchmark.sources.catalog import (
    DEFAULT_NAMESPACE,
    register_external_table,
    table_name,
)
from touchmark.sources.store import StoredTable, TableVersion
from touchmark.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)

BUILT = "built"
REUSED = "reused"

# Reports end in small stages that leave most cores idle, so run several concurrently.
CONCURRENT_REPORTS = 4


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh (``action``) and the metadata of the published build."""

    report: str
    action: str
    params: ReportParams
    row_count: int
    built_on: date


def summarize_refreshes(
    spark: SparkSession, results: Sequence[RefreshResult]
) -> DataFrame:
    """Return a summary with one row per refresh."""
    columns = {
        "report": pa.array([result.report for result in results], pa.string()),
        "action": pa.array([result.action for result in results], pa.string()),
        "start_date": pa.array(
            [result.params.window.start for result in results], pa.date32()
        ),
        "end_date": pa.array(
            [result.params.window.end for result in results], pa.date32()
        ),
        "row_count": pa.array([result.row_count for result in results], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _parse_build_metadata(version: TableVersion) -> RefreshResult:
    metadata = version.notes
    params = ReportParams.from_json(metadata["params"])
    built_on = date.fromisoformat(metadata["built_on"])
    return RefreshResult(
        metadata["report"], BUILT, params, metadata["row_count"], built_on
    )


def _get_last_build(extract: StoredTable, report: Report) -> RefreshResult | None:
    """Return the extract's last completed build if its schema and revision match the report's, otherwise None."""
    schema_matches = extract.version and extract.version.schema == report.schema
    if not schema_matches or extract.notes.get("revision") != report.revision:
        return None
    return _parse_build_metadata(extract.version)


class ReportRefresher:
    """Builds reports from ``source`` into ``output/<report>`` and publishes them in ``namespace``.

    All state is stored in ``output``, so a new instance with the same ``output`` resumes where the last one stopped.

    ``reach_back_days`` is the lookback period for late-arriving rows. If it is set, a daily report is refreshed
    incrementally when its window changes: published dates are reused, except for the last ``reach_back_days``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        namespace: str = DEFAULT_NAMESPACE,
        reach_back_days: int | None = None,
    ) -> None:
        if not spark.catalog.databaseExists(namespace):
            raise ValueError(f"the catalog has no namespace {namespace!r}")
        if reach_back_days is not None and reach_back_days < 0:
            raise ValueError(
                f"reach_back_days must not be negative, got {reach_back_days}"
            )
        self.spark = spark
        self.output = resolve_output_dir(spark, output, "reports")
        self._tables = open_tables(spark, source)
        self._namespace = namespace
        self._reach_back = (
            None if reach_back_days is None else timedelta(reach_back_days)
        )

    def refresh(
        self, report: Report, params: ReportParams, force: bool = False
    ) -> RefreshResult:
        """Build and publish a report, unless its last completed build had the same parameters and definition.

        The build is committed only after it is published, so one that fails at any point is redone on the next run.
        ``force`` ignores earlier builds; use it to pick up late-arriving rows for an unchanged window.
        """
        params = report.effective_params(params)
        schema = report.schema
        table = table_name(report.name, self._namespace)
        extract = self._extract(report)
        last_build = None if force else _get_last_build(extract, report)
        if last_build and last_build.params == params:
            # Re-register the table: the catalog may be new, or may point to a later build that was never committed.
            register_external_table(self.spark, table, extract.locations[0], schema)
            logger.info("%s is up to date", report.name)
            return replace(last_build, action=REUSED)

        metadata = {
            "report": report.name,
            "params": params.to_json(),
            "built_on": date.today().isoformat(),
        }
        if last_build and (finalized_days := self._settled_days(last_build, params)):
            df = report.with_known_days(
                self._tables, params, extract.read(), finalized_days
            )
        else:
            df = report(self._tables, params)
        [staged_dir] = extract.stage(df)
        row_count = extract.read_folders([staged_dir], schema).count()
        register_external_table(
            self.spark, table, f"{extract.path}/{staged_dir}", schema
        )
        extract.commit(
            schema,
            [staged_dir],
            row_count=row_count,
            revision=report.revision,
            **metadata,
        )
        logger.info("published %s with %d rows", report.name, row_count)
        return _parse_build_metadata(extract.version)

    def refresh_many(
        self,
        reports: Sequence[Report],
        params: ReportParams,
        force: bool = False,
        concurrency: int = CONCURRENT_REPORTS,
    ) -> list[RefreshResult]:
        """Refresh each report once, ``concurrency`` at a time.

        If any report fails, the run fails. Reports that have already completed stay published and committed.
        """
        unique_reports = list(dict.fromkeys(reports))
        if concurrency == 1:
            return [self.refresh(report, params, force) for report in unique_reports]
        pool = ThreadPoolExecutor(concurrency, thread_name_prefix="refresh")
        try:
            # Wrap the target once per report so that each thread gets its own copy of the caller's job properties.
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.refresh),
                    report,
                    params,
                    force,
                )
                for report in unique_reports
            ]
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

    def published(self, report: Report) -> DataFrame:
        """Return the report's current catalog table."""
        return self.spark.table(table_name(report.name, self._namespace))

    def builds(self, report: Report) -> list[RefreshResult]:
        """Return the history of the report's completed builds, oldest first."""
        return [
            _parse_build_metadata(version)
            for version in self._extract(report).history()
        ]

    def stored_rows(self, report: Report, params: ReportParams) -> DataFrame | None:
        """Return the last build's rows if it matches ``params``, else None. They stay readable after later builds."""
        extract = self._extract(report)
        last_build = _get_last_build(extract, report)
        return (
            extract.read()
            if last_build and last_build.params == report.effective_params(params)
            else None
        )

    def _settled_days(
        self, build: RefreshResult, requested_params: ReportParams
    ) -> DateWindow | None:
        """Return the dates of an earlier build for the same advertiser that late-arriving rows cannot have changed."""
        window = build.params.window
        if self._reach_back is None or build.params != replace(
            requested_params, window=window
        ):
            return None
        cutoff_date = min(window.end, build.built_on - timedelta(1)) - self._reach_back
        return (
            DateWindow(window.start, cutoff_date)
            if window.start <= cutoff_date
            else None
        )

    def _extract(self, report: Report) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{report.name}")
