"""Jobs that refresh a module, a list of reports, or one report over a series of windows."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import (
    FIRST_MONTH,
    LAST_TWO_NIGHTLY_WINDOWS,
    REPORT_WINDOW,
    DEFAULT_REPORT_PARAMS,
    SECOND_MONTH,
)
from touchmark.operators.aggregates import diff_row_counts
from touchmark.operators.filters import filter_by_date_range
from touchmark.params import DateWindow, ReportParams
from touchmark.plans import MODULES, REPORTS, find_report
from touchmark.plans.custom import ReportRegistry
from touchmark.refresh.refresher import ReportRefresher, summarize_refreshes
from touchmark.session import resolve_output_dir
from touchmark.sources.tables import Source, open_tables


class RefreshCommand(NamedTuple):
    """The window and force flag for a single report refresh."""

    window: DateWindow
    force: bool = False


# Month-end close: publish a month, rerun it unchanged, rebuild it for late-arriving rows, then publish the next.
MONTH_END_CLOSE = (
    RefreshCommand(FIRST_MONTH),
    RefreshCommand(FIRST_MONTH),
    RefreshCommand(FIRST_MONTH, force=True),
    RefreshCommand(SECOND_MONTH),
)

# Maximum delay between a conversion's event time and its arrival; late_arrival_profile measures it.
MAX_DELAY_DAYS = 21


def refresh_module(
    spark: SparkSession,
    source: Source,
    module: str,
    start: date | str,
    end: date | str | None = None,
    *,
    advertiser_id: int | None = None,
    definitions: ReportRegistry = ReportRegistry(),
    force: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build and publish a module's reports from ``start`` through ``end``, which defaults to today.

    ``definitions`` supplies a custom module file and report folder. Existing builds in ``output`` with the same
    parameters are reused. Returns one row per report, with the action taken and the published row count.
    """
    params = ReportParams(DateWindow(start, end), advertiser_id)
    tables = open_tables(spark, source)
    results = ReportRefresher(spark, tables, output).refresh_many(
        definitions.module(module, tables), params, force
    )
    return summarize_refreshes(spark, results).select(
        F.lit(module).alias("module_name"), "*"
    )


def refresh_every_module(
    spark: SparkSession,
    source: Source,
    window: DateWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`refresh_module` for each module sequentially. A report shared between modules is built once."""
    tables, output = open_tables(spark, source), resolve_output_dir(
        spark, output, "reports"
    )
    summaries = [
        refresh_module(spark, tables, module, window.start, window.end, output=output)
        for module in MODULES
    ]
    return reduce(DataFrame.unionByName, summaries)


def refresh_reports(
    spark: SparkSession,
    source: Source,
    names: Sequence[str] = tuple(REPORTS),
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    force: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly refresh: build and publish the named reports (all by default) and return their row counts.

    The logs are not cached between reports. Each report scans only the columns and dates it needs, which is
    cheaper than caching every column of the widest date range on the executors.
    """
    reports = [find_report(name) for name in names]
    results = ReportRefresher(spark, source, output).refresh_many(
        reports, params, force
    )
    return summarize_refreshes(spark, results).select("report", "row_count")


def refresh_report(
    spark: SparkSession,
    source: Source,
    name: str = "mau_revenue_daily",
    commands: Sequence[RefreshCommand] = MONTH_END_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Run refresh commands for one report sequentially and return the final published table.

    An unchanged window rewrites nothing unless it is forced; a new window replaces the table entirely.
    """
    report = find_report(name)
    refresher = ReportRefresher(spark, source, output)
    for command in commands:
        refresher.refresh(report, ReportParams(command.window), command.force)
    return refresher.published(report)


def roll_report(
    spark: SparkSession,
    source: Source,
    name: str = "clicks_installs_engagement",
    windows: Sequence[DateWindow] = LAST_TWO_NIGHTLY_WINDOWS,
    lookback_days: int = MAX_DELAY_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh a daily report for each of ``windows`` and return the final published table.

    After the first build, only new dates and the last ``lookback_days``, which late-arriving rows can still change,
    are read from the logs, so the cost of a nightly run does not depend on its window length.
    """
    report = find_report(name)
    refresher = ReportRefresher(spark, source, output, reach_back_days=lookback_days)
    for window in windows:
        refresher.refresh(report, ReportParams(window))
    return refresher.published(report)


def restate_report(
    spark: SparkSession,
    source: Source,
    name: str = "mau_revenue_daily",
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild a report including late-arriving data and return a diff of the added (+) and removed (-) rows.

    The baseline is the build in ``output`` for these parameters. If there is none, the baseline is computed from
    the conversions received by the end of the window, and is neither stored nor published.
    """
    report = find_report(name)
    tables = open_tables(spark, source)
    refresher = ReportRefresher(spark, tables, output)
    baseline_df = refresher.stored_rows(report, params)
    if baseline_df is None:
        on_time_df = filter_by_date_range(
            tables["log_conversions"], "log_received", None, params.window.after_end(1)
        )
        baseline_df = report(ChainMap({"log_conversions": on_time_df}, tables), params)
    refresher.refresh(report, params, force=True)
    return diff_row_counts(baseline_df, refresher.published(report))
