"""Filters that restrict a log to a tenant and a date range.

Bounds compare the raw timestamp column with constants, so they are pushed down to Parquet and JDBC scans. For a
date-partitioned log they are also applied to the partition column, which enables partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.functions.dates import midnight
from touchmark.params import DateWindow, ReportParams, parse_date
from touchmark.sources.schemas import LOG_DATE


def filter_by_advertiser(rows: DataFrame, advertiser_id: int | None) -> DataFrame:
    """Return one tenant's rows, or all rows if ``advertiser_id`` is None."""
    return (
        rows
        if advertiser_id is None
        else rows.filter(F.col("advertiser_id") == advertiser_id)
    )


def filter_by_date_range(
    rows: DataFrame,
    time_col: str,
    start: date | None,
    stop: date | None,
    closed: bool = False,
) -> DataFrame:
    """Return rows from midnight of ``start`` (inclusive) to midnight of ``stop`` (exclusive); None means unbounded.

    ``closed`` makes the upper bound inclusive, keeping rows at exactly midnight of ``stop``.
    """
    column_types = {time_col: "timestamp_ntz"}
    if time_col == "log_created" and LOG_DATE in rows.columns:
        column_types[LOG_DATE] = "date"
    for name, data_type in column_types.items():
        if start is not None:
            rows = rows.filter(F.col(name) >= midnight(start).cast(data_type))
        if stop is not None:
            upper_bound = midnight(stop).cast(data_type)
            rows = rows.filter(
                F.col(name) <= upper_bound if closed else F.col(name) < upper_bound
            )
    return rows


def filter_by_window(
    rows: DataFrame, window: DateWindow, time_col: str = "log_created"
) -> DataFrame:
    """Return rows whose ``time_col`` falls within the date window."""
    return filter_by_date_range(rows, time_col, window.start, window.after_end(1))


def filter_report_scope(
    rows: DataFrame, params: ReportParams, time_col: str = "log_created"
) -> DataFrame:
    """Return rows of the report's advertiser whose ``time_col`` falls within the report's date window."""
    return filter_by_window(
        filter_by_advertiser(rows, params.advertiser_id), params.window, time_col
    )


def filter_until_horizon(
    rows: DataFrame, params: ReportParams, closed: bool = False
) -> DataFrame:
    """Return rows logged from the window's start until ``horizon_days`` after its end, regardless of install time."""
    if params.horizon_days is None:
        raise ValueError("following a cohort needs horizon_days")
    horizon = params.window.after_end(params.horizon_days)
    return filter_by_date_range(
        rows, "log_created", params.window.start, horizon, closed
    )


def filter_cohort_scope(
    rows: DataFrame, params: ReportParams, closed: bool = False
) -> DataFrame:
    """Return the activity, up to the horizon, of users who installed within the window."""
    return filter_until_horizon(
        filter_report_scope(rows, params, "install_created"), params, closed
    )


def build_batch_predicates(
    time_col: str, cutoffs: Sequence[date | str]
) -> list[Column]:
    """Build predicates that split rows into consecutive batches, starting a new batch on each cutoff date.

    Every row matches exactly one predicate; rows with a null timestamp go in the first batch.
    """
    boundaries = [midnight(day) for day in sorted(set(map(parse_date, cutoffs)))]
    if not boundaries:
        return [F.lit(True)]
    timestamp = F.col(time_col)
    range_predicates = [
        (timestamp >= start) & (timestamp < stop)
        for start, stop in pairwise(boundaries)
    ]
    return [
        timestamp.isNull() | (timestamp < boundaries[0]),
        *range_predicates,
        timestamp >= boundaries[-1],
    ]


def deduplicate_conversions(
    conversions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate conversions on ``log_id`` and ``columns``. Only these columns are shuffled and returned."""
    return conversions.select("log_id", *columns).distinct()
