"""One job per standard report.

Each job builds its report for ``params`` (window, optional advertiser and, for cohort reports, horizon), replaces
the typed extract in ``output/<report>``, publishes it under the report's name and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchmark import plans
from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.params import ReportParams
from touchmark.refresh.refresher import ReportRefresher
from touchmark.sources.tables import Source


def publish_report(
    spark: SparkSession,
    source: Source,
    report: plans.Report,
    params: ReportParams,
    output: str | None = None,
) -> DataFrame:
    """Run a full refresh of a report and return its published table."""
    refresher = ReportRefresher(spark, source, output)
    refresher.refresh(report, params, force=True)
    return refresher.published(report)


def dau_revenue(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily active users, payers and revenue per app and install publisher."""
    return publish_report(spark, source, plans.dau_revenue, params, output)


def mau_revenue(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish active users, payers and revenue per calendar month, app and install source."""
    return publish_report(spark, source, plans.mau_revenue, params, output)


def mau_revenue_daily(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish the monthly active-user measures at daily grain, with app and ad network IDs."""
    return publish_report(spark, source, plans.mau_revenue_daily, params, output)


def wau_events_revenue(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish weekly users and events by publisher, device type and price point."""
    return publish_report(spark, source, plans.wau_events_revenue, params, output)


def assisted_installs(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily install touchpoints by touchpoint publisher and attributed publisher, with assists flagged."""
    return publish_report(spark, source, plans.assisted_installs, params, output)


def clicks_installs_engagement(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily clicks, installs, opens and events by publisher, campaign and app."""
    return publish_report(
        spark, source, plans.clicks_installs_engagement, params, output
    )


def clicks_reengagement(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily re-engagement clicks and the resulting re-engagements."""
    return publish_report(spark, source, plans.clicks_reengagement, params, output)


def engagements_by_event_name(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily opens, events and installs by event name and effective publisher."""
    return publish_report(
        spark, source, plans.engagements_by_event_name, params, output
    )


def device_engagements_clicks(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish daily cost, clicks, conversions and revenue by partner, device type and carrier."""
    return publish_report(
        spark, source, plans.device_engagements_clicks, params, output
    )


def lifetime_value(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish installs, events, revenue and cost by install date, age and effective publisher."""
    return publish_report(spark, source, plans.lifetime_value, params, output)


def lifetime_value_geo(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish an install cohort's all-time totals per postal code, with map coordinates."""
    return publish_report(spark, source, plans.lifetime_value_geo, params, output)


def retention_24h(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish retained user counts for each 24-hour period after install."""
    return publish_report(spark, source, plans.retention_24h, params, output)


def cohort_revenue_events(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish revenue and events by install date and calendar days since the install."""
    return publish_report(spark, source, plans.cohort_revenue_events, params, output)


def ltv_installs_day(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish cumulative revenue and events per install cohort."""
    return publish_report(spark, source, plans.ltv_installs_day, params, output)


def reengagement_value_day(
    spark: SparkSession,
    source: Source,
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Publish cumulative revenue per re-engagement cohort."""
    return publish_report(spark, source, plans.reengagement_value_day, params, output)
