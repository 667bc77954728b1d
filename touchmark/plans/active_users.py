"""Active-user reports. Distinct counts are not additive across periods, so each report reads the log directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.functions.dates import day, month_label, week_label
from touchmark.functions.measures import sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    is_clean,
)
from touchmark.operators.aggregates import user_totals
from touchmark.operators.filters import filter_report_scope
from touchmark.operators.lookups import with_publisher_name, with_site_name
from touchmark.params import ReportParams
from touchmark.plans.report import report
from touchmark.sources.tables import Tables

_MONTHLY_COLUMNS = """
    advertiser_id bigint, date date, site_id bigint, site_name string, install_publisher_id bigint,
    install_publisher_name string, install_ad_network_id bigint, distinct_users bigint,
    distinct_paying_users bigint, revenues double
"""
_MONTHLY_NAMES = {"users": "distinct_users", "payers": "distinct_paying_users"}


def _count_users_by_install_source(
    tables: Tables, params: ReportParams, period: Column
) -> DataFrame:
    keys = [
        "advertiser_id",
        "date",
        "site_id",
        "install_publisher_id",
        "install_ad_network_id",
    ]
    return (
        filter_report_scope(tables["log_conversions"], params)
        .filter(is_clean() & has_type(*ACTIVITY_TYPES))
        .withColumn("date", period)
        .transform(user_totals, keys)
        .transform(with_site_name, tables)
        .transform(
            with_publisher_name,
            tables,
            "install_publisher_id",
            "install_publisher_name",
        )
    )


@report(
    """
    advertiser_id bigint, date date, site_name string, install_publisher_id bigint,
    install_publisher_name string, daily_distinct_users bigint, daily_distinct_paying_users bigint,
    daily_revenue_sum double
    """,
    day_column="date",
)
def dau_revenue(tables: Tables, params: ReportParams) -> DataFrame:
    """Aggregate users, payers and revenue by day, app, install publisher and ad network.

    The app ID and ad network are omitted from the output, so distinct groups can look like duplicates.
    """
    return _count_users_by_install_source(
        tables, params, day("log_created")
    ).withColumnsRenamed(
        {
            "users": "daily_distinct_users",
            "payers": "daily_distinct_paying_users",
            "revenues": "daily_revenue_sum",
        }
    )


@report(_MONTHLY_COLUMNS)
def mau_revenue(tables: Tables, params: ReportParams) -> DataFrame:
    """Aggregate users, payers and revenue by calendar month and install source. Months are clipped to the window."""
    return _count_users_by_install_source(
        tables, params, month_label("log_created")
    ).withColumnsRenamed(_MONTHLY_NAMES)


@report(_MONTHLY_COLUMNS, day_column="date")
def mau_revenue_daily(tables: Tables, params: ReportParams) -> DataFrame:
    """Compute the monthly report's columns at daily grain. This is not a rolling monthly window."""
    return _count_users_by_install_source(
        tables, params, day("log_created")
    ).withColumnsRenamed(_MONTHLY_NAMES)


@report("""
    advertiser_id bigint, week date, publisher string, device_type string, events bigint, weekly_users bigint,
    revenues_usd double
""")
def wau_events_revenue(tables: Tables, params: ReportParams) -> DataFrame:
    """Aggregate weekly users and events by install publisher, device type, app, named event and price point.

    ``revenues_usd`` is a grouping key here, not a sum, so adding up rows gives neither weekly users nor weekly revenue.
    """
    keys = [
        "advertiser_id",
        "install_publisher_id",
        "device_type",
        "site_id",
        "site_event_id",
        "revenues_usd",
    ]
    return (
        filter_report_scope(tables["log_conversions"], params)
        .filter(is_clean() & has_type(*ENGAGEMENT_TYPES))
        .groupBy(*keys, week_label("log_created").alias("week"))
        .agg(*sums("events"), F.count_distinct(USER_KEY).alias("weekly_users"))
        .transform(with_publisher_name, tables, "install_publisher_id", "publisher")
    )
