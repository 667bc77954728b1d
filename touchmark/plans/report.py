"""Report definitions: a DataFrame plan and its output schema."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchmark.params import DateWindow, ReportParams
from touchmark.sources.schemas import cast_to_schema
from touchmark.sources.tables import Tables

Plan = Callable[[Tables, ReportParams], DataFrame]


@dataclass(frozen=True)
class Report:
    """A named plan. Calling it with ``(tables, params)`` returns a lazy DataFrame and writes nothing.

    Attributes:
        columns: The extract's schema as a DDL string.
        horizon_days: The default horizon of a cohort report; None for a report that has no horizon.
        day_column: The date column, for reports in which each row depends on only one day of the logs.
        revision: Fingerprint of a definition outside the library. Changing it invalidates earlier builds.
    """

    name: str
    plan: Plan
    columns: str
    horizon_days: int | None = None
    day_column: str | None = None
    revision: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema of the extract."""
        return StructType.fromDDL(self.columns)

    def effective_params(self, params: ReportParams) -> ReportParams:
        """Return ``params`` with the horizon defaulted if unset, or cleared if this report has no horizon."""
        if self.horizon_days is None or params.horizon_days is None:
            return replace(params, horizon_days=self.horizon_days)
        return params

    def __call__(self, tables: Tables, params: ReportParams) -> DataFrame:
        return cast_to_schema(
            self.plan(tables, self.effective_params(params)), self.schema
        )

    def with_known_days(
        self,
        tables: Tables,
        params: ReportParams,
        previous_df: DataFrame,
        days: DateWindow,
    ) -> DataFrame:
        """Build the report incrementally, reusing ``previous_df`` for ``days`` and computing only the other dates."""
        window = params.window
        overlap_start = max(days.start, window.start)
        overlap_end = min(days.end, window.end)
        if self.day_column is None or overlap_start > overlap_end:
            return self(tables, params)
        df = previous_df.filter(
            F.col(self.day_column).between(overlap_start, overlap_end)
        )
        if window.start < overlap_start:
            df = df.union(
                self(
                    tables,
                    replace(
                        params,
                        window=DateWindow(window.start, overlap_start - timedelta(1)),
                    ),
                )
            )
        if overlap_end < window.end:
            df = df.union(
                self(
                    tables,
                    replace(
                        params,
                        window=DateWindow(overlap_end + timedelta(1), window.end),
                    ),
                )
            )
        return df


def report(
    columns: str, horizon_days: int | None = None, day_column: str | None = None
) -> Callable[[Plan], Report]:
    """Wrap the decorated plan in a :class:`Report` of the same name."""
    return lambda plan: Report(plan.__name__, plan, columns, horizon_days, day_column)


def sql_report(
    name: str, statement: str, columns: str, horizon_days: int | None = None
) -> Report:
    """Create a report from a Spark SQL statement.

    The statement references input tables in braces, e.g. ``{log_conversions}``, and may use the typed parameters
    ``:start``, ``:end``, ``:advertiser_id`` and ``:horizon_days``; the last two can be null.
    """

    def plan(tables: Tables, params: ReportParams) -> DataFrame:
        referenced_tables = {
            table: tables[table] for table in tables if f"{{{table}}}" in statement
        }
        sql_args = {
            **asdict(params.window),
            "advertiser_id": params.advertiser_id,
            "horizon_days": params.horizon_days,
        }
        return SparkSession.active().sql(statement, args=sql_args, **referenced_tables)

    return Report(
        name,
        plan,
        columns,
        horizon_days,
        revision=hashlib.sha256(statement.encode()).hexdigest(),
    )
