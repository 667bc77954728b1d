"""Process advertisers' queued refresh requests in a single pass over the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.dates import day
from touchmark.functions.measures import or_default, sum_if, sums
from touchmark.functions.text import FieldType, parse_text
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
)
from touchmark.operators.aggregates import count_users, aggregate_per_user, user_totals
from touchmark.operators.filters import filter_by_window
from touchmark.params import DateWindow
from touchmark.plans import MODULES
from touchmark.session import resolve_output_dir
from touchmark.sources.catalog import publish_table
from touchmark.sources.schemas import to_output_types
from touchmark.sources.store import StoredTable, write_extract
from touchmark.sources.tables import Source, Tables, open_tables

OK = "ok"

_WINDOW_KEYS = ["advertiser_id", "first_day", "last_day"]


def validate_dates(requests: DataFrame) -> DataFrame:
    """Add each request's parsed ``first_day`` and ``last_day``, and a ``verdict``: 'ok' or the first validation error.

    A null end date defaults to the date of the request.
    """
    end_date = F.col("end_date")
    date_columns = {
        "first_day": parse_text(F.col("start_date"), FieldType.DATE),
        "last_day": F.when(end_date.isNull(), day("requested_at")).otherwise(
            parse_text(end_date, FieldType.DATE)
        ),
    }
    status = (
        F.when(~all_not_null("first_day", "last_day"), "bad_date")
        .when(F.col("first_day") > F.col("last_day"), "bad_order")
        .otherwise(OK)
    )
    return requests.withColumns(date_columns).withColumn("verdict", status)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply :func:`validate_dates` and flag non-standard modules. Module errors take precedence over date errors."""
    status = F.when(F.col("module_name").isin(*MODULES), F.col("verdict")).otherwise(
        "bad_module"
    )
    return validate_dates(requests).withColumn("verdict", status)


def _get_requested_activity(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return dated activity in the requests' overall date range. Literal bounds allow predicate pushdown."""
    start, end = requests.agg(F.min("first_day"), F.max("last_day")).first()
    activity = tables["log_conversions"].filter(is_clean() & has_type(*ACTIVITY_TYPES))
    activity = (
        activity.filter(F.lit(False))
        if start is None
        else filter_by_window(activity, DateWindow(start, end))
    )
    return activity.withColumn("date", day("log_created"))


def refresh_request_queue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish daily users, payers and revenue per app for each advertiser's latest valid 'UA' request.

    All existing rows for a processed advertiser in the table ``requested_daily_users`` are replaced, even
    if its new window is empty; other advertisers' rows are preserved. Requests with invalid dates are written,
    with the reason, to ``output/invalid_requests``.
    """
    tables = open_tables(spark, source)
    output = resolve_output_dir(spark, output, "request_queue")
    requests = validate_dates(tables["refresh_requests"])
    invalid_requests = requests.filter(F.col("verdict") != OK).withColumnRenamed(
        "verdict", "reason"
    )
    write_extract(
        invalid_requests.drop("first_day", "last_day"), f"{output}/invalid_requests"
    )

    latest_requests = (
        requests.filter(
            (F.col("verdict") == OK)
            & (F.col("module_name") == "UA")
            & all_not_null("advertiser_id")
        )
        .groupBy("advertiser_id")
        .agg(
            F.max(
                F.struct("requested_at", "request_id", "first_day", "last_day")
            ).alias("latest")
        )
        .select("advertiser_id", "latest.*")
    )
    # Pre-aggregate the log before joining to the requests to avoid skew: one advertiser may have most of the rows.
    activity = _get_requested_activity(tables, latest_requests)
    totals = user_totals(activity, ["advertiser_id", "site_id", "date"]).fillna(
        0, ["revenues"]
    )
    requested_totals = totals.join(latest_requests, "advertiser_id").filter(
        F.col("date").between(F.col("first_day"), F.col("last_day"))
    )
    daily_totals = to_output_types(requested_totals, "request_id", *totals.columns)
    extract = StoredTable(spark, f"{output}/requested_daily_users")
    if extract.version is not None:
        daily_totals = daily_totals.unionByName(
            extract.read().join(latest_requests, "advertiser_id", "left_anti")
        )
    extract.replace(daily_totals)
    return publish_table(extract, "requested_daily_users")


def _count_users_by_previous_activity(activity: DataFrame) -> DataFrame:
    """Count each day's users and payers, grouped by their previous activity date and previous payment date."""
    preceding_window = (
        Window.partitionBy("advertiser_id", USER_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    payment_date = F.when(F.col("paid"), F.col("date"))
    previous_dates = {
        "seen_before": F.max("date").over(preceding_window),
        "paid_before": F.when(
            F.col("paid"), F.max(payment_date).over(preceding_window)
        ),
    }
    user_days = aggregate_per_user(activity, ["advertiser_id", "date"]).withColumns(
        previous_dates
    )
    return count_users(user_days, ["advertiser_id", "date", *previous_dates])


def requested_window_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every request and return exact users, payers and revenue for each valid request's window.

    A user is counted on their first active day in a window, that is, when their previous active day is null or
    before its start. This lets the log be pre-aggregated to counts per date pair before the join to the windows,
    so the cost of processing the log does not grow with the number of requests.
    """
    tables = open_tables(spark, source)
    requests = validate_requests(tables["refresh_requests"])
    is_valid = F.col("verdict") == OK
    windows = requests.filter(is_valid).select(*_WINDOW_KEYS).distinct()

    def is_first_in_window(previous_date_column: str) -> Column:
        return or_default(F.col(previous_date_column) < F.col("first_day"), True)

    totals = (
        _count_users_by_previous_activity(_get_requested_activity(tables, windows))
        .join(windows, "advertiser_id")
        .filter(F.col("date").between(F.col("first_day"), F.col("last_day")))
        .groupBy(*_WINDOW_KEYS)
        .agg(
            sum_if(is_first_in_window("seen_before"), "users").alias("users"),
            sum_if(is_first_in_window("paid_before"), "payers").alias("payers"),
            *sums("revenues"),
        )
    )
    measures = (
        F.when(is_valid, or_default(name, 0)).alias(name)
        for name in ("users", "payers", "revenues")
    )
    return to_output_types(
        requests.join(totals, _WINDOW_KEYS, "left"), "request_id", "verdict", *measures
    )
