"""Export a module's reports as CSV for downstream consumers, each to a fixed path."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import LAST_MONTH, REPORT_WINDOW
from touchmark.functions.measures import sum_or_zero
from touchmark.params import DateWindow, ReportParams
from touchmark.plans import find_report
from touchmark.plans.custom import ReportRegistry
from touchmark.session import resolve_output_dir
from touchmark.sources.csv import export_csv, layout_from_schema, read_csv
from touchmark.sources.tables import Source, open_tables


class ReportExport(NamedTuple):
    """An exported report's path, relative to the output directory, and its row count."""

    report: str
    place: str
    row_count: int


# Export two dashboard modules for the full reporting window, then re-export the first for the last month.
SEASON_RUNS = (("UA", REPORT_WINDOW), ("Engagement", REPORT_WINDOW), ("UA", LAST_MONTH))

# The date and measure columns that consumers use to reconcile each report in the standard modules.
CONTROL_TOTALS = {
    "dau_revenue": ("date", "daily_distinct_users"),
    "clicks_installs_engagement": ("log_date", "clicks"),
    "retention_24h": ("date", "retained_users"),
    "ltv_installs_day": ("date", "installs1"),
    "lifetime_value_geo": (None, "installs"),
}


def export_module(
    spark: SparkSession,
    source: Source,
    module: str,
    window: DateWindow,
    output: str,
    advertiser_id: int | None = None,
    definitions: ReportRegistry = ReportRegistry(),
) -> list[ReportExport]:
    """Overwrite the CSV files in ``output/<report>`` for each report in a module, leaving other files untouched."""
    tables = open_tables(spark, source)
    params = ReportParams(window, advertiser_id)
    exports = []
    for report in definitions.module(module, tables):
        observation = Observation()
        export_csv(
            report(tables, params).observe(observation, F.count("*").alias("rows")),
            output,
            report.name,
        )
        exports.append(ReportExport(report.name, report.name, observation.get["rows"]))
    return exports


def _compute_control_totals(
    spark: SparkSession, output: str, export: ReportExport
) -> DataFrame:
    exported_df = read_csv(
        spark,
        f"{output}/{export.place}/*.csv",
        layout_from_schema(find_report(export.report).schema),
    )
    date_column, measure_column = CONTROL_TOTALS[export.report]
    return exported_df.groupBy(
        F.lit(export.report).alias("report"),
        (F.col(date_column) if date_column else F.lit(None).cast("date")).alias("date"),
        F.lit(export.place).alias("place"),
    ).agg(F.count("*").alias("records"), sum_or_zero(measure_column).alias("total"))


def module_csv_handover(
    spark: SparkSession,
    source: Source,
    runs: Sequence[tuple[str, DateWindow]] = SEASON_RUNS,
    output: str | None = None,
) -> DataFrame:
    """Export standard modules sequentially and return daily control totals computed from the final CSV files."""
    tables, output = open_tables(spark, source), resolve_output_dir(
        spark, output, "csv_handover"
    )
    latest = {
        export.report: export
        for run in runs
        for export in export_module(spark, tables, *run, output)
    }
    return reduce(
        DataFrame.unionByName,
        (_compute_control_totals(spark, output, export) for export in latest.values()),
    )
