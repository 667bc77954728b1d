"""Command-line entry point: ``python -m touchmark --module UA --start 2015-10-01 --source DIR --output DIR``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from touchmark.params import DateWindow, ReportParams
from touchmark.plans import REPORTS
from touchmark.plans.custom import ReportRegistry
from touchmark.refresh.refresher import ReportRefresher
from touchmark.session import get_session
from touchmark.sources.catalog import DEFAULT_NAMESPACE
from touchmark.sources.csv import export_csv
from touchmark.sources.jdbc import Database, database_tables
from touchmark.sources.tables import open_tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchmark", description="Build and publish attribution reports."
    )
    report_group = parser.add_mutually_exclusive_group(required=True)
    report_group.add_argument("--module", help="refresh the reports of this module")
    report_group.add_argument(
        "--reports", nargs="+", metavar="NAME", help="refresh these reports"
    )
    report_group.add_argument(
        "--all", action="store_true", help="refresh every standard report"
    )
    parser.add_argument(
        "--module-file",
        help="JSON file with your own modules, each a list of report names",
    )
    parser.add_argument(
        "--report-folder",
        help="folder with your own reports, as <name>.sql and <name>.types.json",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with one <table>.parquet per input table"
    )
    source_group.add_argument(
        "--database",
        type=Path,
        help="JSON file with the url, properties and tables of a database",
    )
    parser.add_argument(
        "--output", required=True, help="folder that keeps the extracts between runs"
    )
    parser.add_argument(
        "--csv",
        help="folder in which each report also replaces the CSV files in <report>/",
    )
    parser.add_argument("--start", required=True, help="first day, as year-month-day")
    parser.add_argument("--end", help="last day (default: today)")
    parser.add_argument(
        "--advertiser", type=int, help="only this advertiser (default: all)"
    )
    parser.add_argument(
        "--horizon-days", type=int, help="days past the end that cohort reports follow"
    )
    parser.add_argument(
        "--reach-back-days",
        type=int,
        help="when the window moves, keep a daily report's published days except this many last ones",
    )
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="catalog namespace to publish in"
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="rebuild reports that are already up to date",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before any write, refresh the reports and print a summary line for each."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    registry = ReportRegistry(args.module_file, args.report_folder)
    try:
        params = ReportParams(
            DateWindow(args.start, args.end), args.advertiser, args.horizon_days
        )
        database = (
            Database(**json.loads(args.database.read_text())) if args.database else None
        )
        report_names = (
            registry.report_names(args.module)
            if args.module
            else args.reports or REPORTS
        )
        spark = get_session()
        tables = (
            database_tables(spark, database)
            if database
            else open_tables(spark, args.source)
        )
        reports = {name: registry.report(name, tables) for name in report_names}
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    refresher = ReportRefresher(
        spark, tables, args.output, args.namespace, args.reach_back_days
    )
    for result in refresher.refresh_many(list(reports.values()), params, args.force):
        summary = f"{result.report}: {result.action}, {result.row_count} rows"
        if args.csv:
            summary += f", CSV in {export_csv(refresher.published(reports[result.report]), args.csv, result.report)}"
        print(summary)


if __name__ == "__main__":
    main()
