"""Cohort reports: user activity in the days after an install or re-engagement.

Rows exist only for cohort ages with activity; gaps are not filled. Horizons are measured from the end of the
window, so early cohorts are tracked for longer than late ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.credit import ORGANIC, effective_publisher
from touchmark.functions.dates import day, period_24h, period_day
from touchmark.functions.measures import sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    ENGAGEMENT_TYPES,
    USER_KEY,
    has_type,
    is_approved,
    is_clean,
    starts_reengagement,
)
from touchmark.operators.filters import (
    filter_by_advertiser,
    filter_cohort_scope,
    filter_report_scope,
    filter_by_window,
    filter_until_horizon,
)
from touchmark.operators.lookups import (
    LOCATION_COLUMNS,
    lookup,
    with_coordinates,
    with_country_name,
    with_publisher_name,
    with_site_name,
)
from touchmark.operators.pairing import (
    pair_installs_with_activity,
    pair_reengagements_with_activity,
)
from touchmark.operators.windows import group_total, running_sum
from touchmark.params import ReportParams
from touchmark.plans.report import report
from touchmark.sources.tables import Tables


@report(
    """
    advertiser_id bigint, site_id bigint, site_name string, package_name string, publisher_id bigint,
    publisher_name string, ad_network_id bigint, date date, install_interval_day bigint, installs bigint,
    events bigint, revenues double, costs double
    """,
    horizon_days=31,
)
def lifetime_value(tables: Tables, params: ReportParams) -> DataFrame:
    """Sum installs, events, revenue and cost by install date, age and effective publisher, including test traffic."""
    totals = (
        filter_cohort_scope(tables["log_conversions"], params)
        .filter(is_approved() & has_type(*ACTIVITY_TYPES))
        .withColumns(
            {"publisher_id": effective_publisher(), "date": day("install_created")}
        )
        .groupBy(
            "advertiser_id",
            "site_id",
            "package_name",
            "publisher_id",
            "date",
            "install_interval_day",
        )
        .agg(*sums("installs", "events", "costs", revenues="revenues_usd"))
        .transform(with_site_name, tables)
    )
    return lookup(
        totals,
        tables["publishers"],
        {"publisher_id": "id"},
        publisher_name="name",
        ad_network_id="ad_network_id",
    ).fillna(ORGANIC, ["publisher_name"])


@report("""
    advertiser_id bigint, country string, postal_code string, latitude double, longitude double, installs bigint,
    events bigint, revenues double, costs double, opens bigint
""")
def lifetime_value_geo(tables: Tables, params: ReportParams) -> DataFrame:
    """Compute all-time totals per postal code for installs in the window, with map coordinates."""
    return (
        filter_report_scope(tables["log_conversions"], params, "install_created")
        .filter(is_approved() & has_type(*ACTIVITY_TYPES))
        .groupBy("advertiser_id", *LOCATION_COLUMNS)
        .agg(*sums("installs", "events", "costs", "opens", revenues="revenues_usd"))
        .transform(with_country_name, tables, "country")
        .transform(with_coordinates, tables)
    )


@report(
    """
    advertiser_id bigint, site_id bigint, site_name string, install_publisher_id bigint, publisher_name string,
    date date, period bigint, retained_users bigint
    """,
    horizon_days=30,
)
def retention_24h(tables: Tables, params: ReportParams) -> DataFrame:
    """Count distinct users who opened the app in each 24-hour period after their install, per cohort and package.

    The install itself falls in period 1, so that period's count is the cohort size.
    """
    return (
        filter_cohort_scope(tables["log_conversions"], params)
        .filter(is_clean() & has_type("install", "open"))
        .withColumns(
            {
                "date": day("install_created"),
                "period": period_24h("install_created", "log_created"),
            }
        )
        .groupBy(
            "advertiser_id",
            "site_id",
            "package_name",
            "install_publisher_id",
            "date",
            "period",
        )
        .agg(F.count_distinct(USER_KEY).alias("retained_users"))
        .transform(with_site_name, tables)
        .transform(with_publisher_name, tables, "install_publisher_id")
    )


@report(
    "advertiser_id bigint, site_name string, date date, period bigint, revenue double, events bigint, name string",
    horizon_days=30,
)
def cohort_revenue_events(tables: Tables, params: ReportParams) -> DataFrame:
    """Sum revenue and events by app, install publisher (``name``), install date and calendar days since install.

    This is the only report whose horizon has an inclusive upper bound (midnight).
    """
    return (
        filter_cohort_scope(tables["log_conversions"], params, closed=True)
        .filter(is_clean())
        .withColumns(
            {
                "date": day("install_created"),
                "period": period_day("install_created", "log_created"),
            }
        )
        .groupBy("advertiser_id", "site_id", "install_publisher_id", "date", "period")
        .agg(*sums("events", revenue="revenues_usd"))
        .transform(with_site_name, tables)
        .transform(with_publisher_name, tables, "install_publisher_id", "name")
    )


@report(
    """
    advertiser_id bigint, site_id bigint, site_name string, install_publisher_id bigint,
    install_publisher_name string, install_ad_network_id bigint, date date, cohort_interval_day bigint,
    installs1 bigint, installs bigint, revenues_total double, events_total bigint, revenues_cum double,
    events_cum bigint, revenues double, events bigint
    """,
    horizon_days=30,
)
def ltv_installs_day(tables: Tables, params: ReportParams) -> DataFrame:
    """Compute cumulative revenue and events per install cohort, with the cohort totals on every row.

    The cohort is taken from the user's install row, not from values on later rows. ``installs1`` is the
    install count at one cohort age, and ``installs`` is the count for the whole cohort.
    """
    cohort_keys = ["advertiser_id", "site_id", "install_publisher_id", "date"]
    conversions = filter_by_advertiser(tables["log_conversions"], params.advertiser_id)
    activity = filter_until_horizon(conversions, params).filter(is_clean())
    installs = (
        filter_by_window(activity, params.window)
        .filter(has_type("install"))
        .withColumn("date", day("log_created"))
    )
    cohort_metrics = (
        pair_installs_with_activity(installs, activity, cohort_keys)
        .withColumnRenamed("installs", "installs1")
        .withColumns(
            {
                "installs": group_total("installs1", cohort_keys),
                "revenues_total": group_total("revenues", cohort_keys),
                "events_total": group_total("events", cohort_keys),
                "revenues_cum": running_sum(
                    "revenues", cohort_keys, ["cohort_interval_day"]
                ),
                "events_cum": running_sum(
                    "events", cohort_keys, ["cohort_interval_day"]
                ),
            }
        )
        .transform(with_site_name, tables)
    )
    return lookup(
        cohort_metrics,
        tables["publishers"],
        {"install_publisher_id": "id"},
        install_publisher_name="name",
        install_ad_network_id="ad_network_id",
    )


@report("""
    advertiser_id bigint, site_id bigint, site_name string, package_name string, reengagement_publisher_id bigint,
    reengagement_publisher_name string, reengagement_ad_network_id bigint, date date, cohort_interval_day bigint,
    reengagements bigint, revenues_total double, view_through_reengagements bigint,
    click_through_reengagements bigint, revenues double, revenues_cum double
""")
def reengagement_value_day(tables: Tables, params: ReportParams) -> DataFrame:
    """Compute cumulative revenue per re-engagement cohort, with view-through and click-through counts.

    Totals and the running sum span all of a cohort's packages and networks, so those columns break ties within a day.
    """
    cohort_keys = ["advertiser_id", "site_id", "reengagement_publisher_id", "date"]
    detail_keys = ["package_name", "reengagement_ad_network_id"]
    activity = filter_report_scope(tables["log_conversions"], params).filter(
        is_clean() & has_type(*ENGAGEMENT_TYPES)
    )
    reengagements = activity.filter(starts_reengagement()).withColumn(
        "date", day("log_created")
    )
    return (
        pair_reengagements_with_activity(
            reengagements, activity, cohort_keys + detail_keys
        )
        .withColumns(
            {
                "reengagements": group_total("reengagements", cohort_keys),
                "revenues_total": group_total("revenues", cohort_keys),
                "revenues_cum": running_sum(
                    "revenues", cohort_keys, ["cohort_interval_day", *detail_keys]
                ),
            }
        )
        .transform(with_site_name, tables)
        .transform(
            with_publisher_name,
            tables,
            "reengagement_publisher_id",
            "reengagement_publisher_name",
        )
    )
