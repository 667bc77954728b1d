"""User-defined modules and SQL reports, loaded from files that are never modified.

A module file is a JSON object mapping module names to lists of report names. A report folder holds, for each report,
``<name>.sql`` with a Spark SQL statement in the format ``sql_report`` accepts, and optionally ``<name>.types.json``
with column types by position. Column names come from the statement, and undeclared types default to text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame

from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.functions.text import FieldType
from touchmark.params import ReportParams
from touchmark.plans import MODULES, find_report
from touchmark.plans.report import Report, sql_report
from touchmark.sources.catalog import table_name
from touchmark.sources.csv import Field, resolve_layout, cast_to_layout
from touchmark.sources.tables import Tables


@dataclass(frozen=True)
class ReportRegistry:
    """Registry of standard and custom reports and modules. Custom ones override standard ones of the same name."""

    module_file: str | Path | None = None
    report_folder: str | Path | None = None

    def report_names(self, module: str) -> list[str]:
        """Return the names of a module's reports."""
        modules = {
            name: [report.name for report in reports]
            for name, reports in MODULES.items()
        }
        if self.module_file is not None:
            modules |= json.loads(Path(self.module_file).read_text(encoding="utf-8"))
        if module not in modules:
            raise ValueError(
                f"unknown module {module!r}; choose from {', '.join(modules)}"
            )
        return modules[module]

    def report(self, name: str, tables: Tables) -> Report:
        """Return the named report. Custom SQL is analysed against ``tables`` so that invalid statements fail fast."""
        table_name(name)
        if (
            self.report_folder is None
            or not (sql_file := Path(self.report_folder, f"{name}.sql")).is_file()
        ):
            return find_report(name)
        untyped_report = sql_report(
            name, sql_file.read_text(encoding="utf-8"), columns=""
        )
        analysed_df = untyped_report.plan(tables, DEFAULT_REPORT_PARAMS)
        type_file = sql_file.with_suffix(".types.json")
        types = (
            json.loads(type_file.read_text(encoding="utf-8"))
            if type_file.is_file()
            else []
        )
        if len(types) > len(analysed_df.columns):
            raise ValueError(
                f"{type_file} declares {len(types)} types for {len(analysed_df.columns)} columns"
            )
        layout = resolve_layout(
            [Field("", FieldType(type_name or "text")) for type_name in types],
            analysed_df.columns,
        )

        def plan(tables: Tables, params: ReportParams) -> DataFrame:
            return cast_to_layout(untyped_report.plan(tables, params), layout)

        return replace(
            untyped_report,
            plan=plan,
            columns=cast_to_layout(analysed_df, layout).schema.toNullable().toDDL(),
        )

    def module(self, name: str, tables: Tables) -> list[Report]:
        """Return the distinct reports in the named module."""
        return [
            self.report(report_name, tables)
            for report_name in dict.fromkeys(self.report_names(name))
        ]
