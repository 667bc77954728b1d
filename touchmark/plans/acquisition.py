"""Acquisition reports on the installs, assists, engagement and re-engagement driven by publishers' clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.credit import (
    ORGANIC,
    UNKNOWN,
    effective_publisher,
    is_assist,
    strict_effective_publisher,
)
from touchmark.functions.dates import day
from touchmark.functions.measures import sums
from touchmark.functions.traffic import (
    ENGAGEMENT_TYPES,
    has_type,
    is_approved,
    is_attributable,
    is_clean,
    is_paid_reengagement,
    is_production,
)
from touchmark.operators.aggregates import union_facts
from touchmark.operators.filters import filter_report_scope
from touchmark.operators.lookups import (
    with_campaign_name,
    with_publisher_name,
    with_site_event_name,
    with_site_name,
)
from touchmark.operators.pairing import pair_links_with_conversions
from touchmark.params import ReportParams
from touchmark.plans.report import report
from touchmark.sources.tables import Tables

# Clicks have no carrier. This sentinel distinguishes them from conversions whose carrier is unknown.
CLICK_CARRIER = "0"


@report("""
    advertiser_id bigint, site_name string, publisher_name string, attributed_publisher_name string, date date,
    is_nonwindowed_attribution boolean, is_assist boolean, installs bigint
""")
def assisted_installs(tables: Tables, params: ReportParams) -> DataFrame:
    """Count install touchpoints by publisher, attributed publisher and day, split into assists and non-assists.

    ``installs`` counts touchpoints, so an install with two touchpoints from one publisher counts twice.
    """
    links = (
        filter_report_scope(tables["log_attributions"], params, "conversion_created")
        .filter(F.col("conversion_type") == "install")
        .withColumn("date", day("conversion_created"))
    )
    conversions = filter_report_scope(tables["log_conversions"], params).filter(
        is_attributable()
    )
    keys = [
        "advertiser_id",
        "site_id",
        "publisher_id",
        "attributed_publisher_id",
        "date",
        "is_nonwindowed_attribution",
    ]
    return (
        pair_links_with_conversions(links, conversions, keys)
        .withColumnRenamed("pairs", "installs")
        .withColumn("is_assist", is_assist())
        .withColumn(
            "is_nonwindowed_attribution", F.col("is_nonwindowed_attribution") == 1
        )
        .transform(with_site_name, tables)
        .transform(with_publisher_name, tables)
        .transform(
            with_publisher_name,
            tables,
            "attributed_publisher_id",
            "attributed_publisher_name",
        )
    )


@report(
    """
    advertiser_id bigint, log_date date, publisher string, campaign string, site_name string, clicks bigint,
    installs bigint, opens bigint, events bigint
    """,
    day_column="log_date",
)
def clicks_installs_engagement(tables: Tables, params: ReportParams) -> DataFrame:
    """Sum daily clicks, installs, opens and events by publisher, campaign and app name, including debug and test rows.

    IDs that share a name are grouped together, as are all inactive publishers.
    """
    keys = [
        "advertiser_id",
        day("log_created").alias("log_date"),
        "campaign_id",
        "site_id",
    ]
    clicks = (
        filter_report_scope(tables["log_attributables"], params)
        .groupBy(*keys, "publisher_id")
        .agg(*sums("clicks"))
    )
    conversions = (
        filter_report_scope(tables["log_conversions"], params)
        .filter(is_approved())
        .groupBy(*keys, F.col("install_publisher_id").alias("publisher_id"))
        .agg(*sums("installs", "opens", "events"))
    )
    return (
        union_facts(clicks, conversions)
        .transform(with_publisher_name, tables, name="publisher", active_only=True)
        .transform(with_campaign_name, tables, "campaign")
        .transform(with_site_name, tables)
        .groupBy("advertiser_id", "log_date", "publisher", "campaign", "site_name")
        .agg(*sums("clicks", "installs", "opens", "events"))
    )


@report("""
    advertiser_id bigint, date date, partner string, campaign string, apps string, clicks bigint,
    reengagements bigint
""")
def clicks_reengagement(tables: Tables, params: ReportParams) -> DataFrame:
    """Count distinct re-engagement clicks and the resulting re-engagements by day, partner, campaign and app.

    The distinct count is grouped by name rather than ID, so the name lookups run before the aggregation.
    """
    is_click = F.col("reengagement_attributable_type") == "click"
    return (
        filter_report_scope(tables["log_conversions"], params, "reengagement_created")
        .filter(is_approved() & has_type(*ENGAGEMENT_TYPES) & is_paid_reengagement())
        .transform(
            with_publisher_name,
            tables,
            "reengagement_publisher_id",
            "partner",
            ORGANIC,
            active_only=True,
        )
        .transform(with_campaign_name, tables, "campaign", ORGANIC)
        .transform(with_site_name, tables, "apps")
        .groupBy(
            "advertiser_id",
            day("reengagement_created").alias("date"),
            "partner",
            "campaign",
            "apps",
        )
        .agg(
            F.count_distinct(
                F.when(is_click, F.col("reengagement_attributable_id_unique1"))
            ).alias("clicks"),
            F.count_if(is_click & (F.col("reengagement_id") == F.col("log_id"))).alias(
                "reengagements"
            ),
        )
    )


@report(
    """
    advertiser_id bigint, site_name string, event_type string, site_event_name string, publisher_name string,
    date date, open_count bigint, event_count bigint, install_count bigint
    """,
    day_column="date",
)
def engagements_by_event_name(tables: Tables, params: ReportParams) -> DataFrame:
    """Aggregate daily opens, events and installs by named event and effective publisher.

    ``event_count`` counts event rows, whereas opens and installs sum their counters.
    """
    return (
        filter_report_scope(tables["log_conversions"], params)
        .filter(is_clean())
        .withColumns(
            {"publisher_id": effective_publisher(), "date": day("log_created")}
        )
        .groupBy(
            "advertiser_id",
            "site_id",
            "event_type",
            "site_event_id",
            "publisher_id",
            "date",
        )
        .agg(
            *sums(open_count="opens", install_count="installs"),
            F.count_if(has_type("event")).alias("event_count")
        )
        .transform(with_site_name, tables)
        .transform(with_site_event_name, tables)
        .transform(with_publisher_name, tables, default=ORGANIC)
    )


@report(
    """
    advertiser_id bigint, date date, partner string, device_type string, device_carrier string, costs double,
    click_count bigint, install_count bigint, event_count bigint, open_count bigint, revenues_usd double
    """,
    day_column="date",
)
def device_engagements_clicks(tables: Tables, params: ReportParams) -> DataFrame:
    """Sum daily cost, clicks, conversions and revenue by partner name, device type and carrier."""
    keys = ["advertiser_id", day("log_created").alias("date"), "device_type"]
    clicks = (
        filter_report_scope(tables["log_attributables"], params)
        .filter(is_production() & has_type("click"))
        .groupBy(*keys, "publisher_id")
        .agg(*sums("costs", click_count="clicks"))
        .withColumn("device_carrier", F.lit(CLICK_CARRIER))
    )
    conversions = (
        filter_report_scope(tables["log_conversions"], params)
        .filter(is_clean())
        .groupBy(
            *keys, strict_effective_publisher().alias("publisher_id"), "device_carrier"
        )
        .agg(
            *sums(
                "costs",
                "revenues_usd",
                install_count="installs",
                event_count="events",
                open_count="opens",
            )
        )
    )
    return (
        union_facts(clicks, conversions)
        .transform(with_publisher_name, tables, name="partner", default=ORGANIC)
        .fillna(UNKNOWN, ["device_type", "device_carrier"])
        .groupBy("advertiser_id", "date", "partner", "device_type", "device_carrier")
        .agg(
            *sums(
                "costs",
                "click_count",
                "install_count",
                "event_count",
                "open_count",
                "revenues_usd",
            )
        )
    )
