"""Control totals over the unfiltered logs, used to reconcile the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.credit import ORGANIC
from touchmark.functions.dates import day
from touchmark.functions.measures import sums, sums_or_zero
from touchmark.functions.traffic import USER_KEY, is_payment, starts_reengagement
from touchmark.operators.aggregates import union_facts
from touchmark.operators.lookups import with_publisher_name
from touchmark.operators.windows import group_total, running_sum
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, open_tables, read_conversions

_APP_DAY_KEYS = ["advertiser_id", "site_id", "date"]
_COHORT_KEYS = ["advertiser_id", "site_id", "install_publisher_id", "install_date"]


def _group_by_app_day(df: DataFrame) -> GroupedData:
    return df.withColumn("date", day("log_created")).groupBy(*_APP_DAY_KEYS)


def daily_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Sum installs, opens, events, revenue and cost per app and day."""
    aggregations = sums("installs", "opens", "events", "costs", revenues="revenues_usd")
    return to_output_types(
        _group_by_app_day(read_conversions(spark, source)).agg(*aggregations)
    )


def status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count conversion rows per advertiser, type and status, which also exposes inconsistently spelled values."""
    conversions = read_conversions(spark, source)
    return conversions.groupBy("advertiser_id", "log_type", "log_status").agg(
        F.count("*").alias("log_rows")
    )


def daily_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct user count per app and day."""
    return _group_by_app_day(read_conversions(spark, source)).agg(
        F.count_distinct(USER_KEY).alias("users")
    )


def daily_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct payer count per app and day, with 0 on days without payments."""
    payer_count = F.count_distinct(F.when(is_payment(), F.col(USER_KEY)))
    return _group_by_app_day(read_conversions(spark, source)).agg(
        payer_count.alias("payers")
    )


def daily_reengagement_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Count re-engagements per app and day using both report definitions: by flag and by self-referencing id."""
    is_click = F.col("reengagement_attributable_type") == "click"
    return _group_by_app_day(read_conversions(spark, source)).agg(
        F.count_if(starts_reengagement()).alias("flagged"),
        F.count_if(starts_reengagement() & is_click).alias("flagged_by_click"),
        F.count_if(F.col("reengagement_id") == F.col("log_id")).alias("self_linked"),
    )


def campaign_install_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum installs and revenue for every known campaign, with 0 for campaigns without conversions."""
    tables = open_tables(spark, source)
    campaign_keys = ["advertiser_id", "campaign_id"]
    totals = (
        tables["log_conversions"]
        .groupBy(*campaign_keys)
        .agg(*sums("installs", revenues="revenues_usd"))
    )
    campaigns = (
        tables["campaigns"]
        .withColumnRenamed("id", "campaign_id")
        .join(totals, campaign_keys, "left")
    )
    return to_output_types(
        campaigns.groupBy(*campaign_keys).agg(*sums_or_zero("installs", "revenues"))
    )


def totals_by_publisher_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sum installs and revenue per install publisher name, and count the ids grouped under each name."""
    tables = open_tables(spark, source)
    return to_output_types(
        tables["log_conversions"]
        .groupBy("advertiser_id", "install_publisher_id")
        .agg(*sums("installs", revenues="revenues_usd"))
        .transform(with_publisher_name, tables, "install_publisher_id", default=ORGANIC)
        .groupBy("advertiser_id", "publisher_name")
        .agg(F.count("*").alias("merged_ids"), *sums("installs", "revenues"))
    )


def daily_clicks_and_installs(spark: SparkSession, source: Source) -> DataFrame:
    """Union the touch and conversion totals per app and day, filling each log's missing measures with 0."""
    tables = open_tables(spark, source)
    touches = _group_by_app_day(tables["log_attributables"]).agg(
        F.lit("touches").alias("log"), *sums("costs", "clicks")
    )
    conversions = _group_by_app_day(tables["log_conversions"]).agg(
        F.lit("conversions").alias("log"), *sums("costs", "installs")
    )
    return to_output_types(union_facts(touches, conversions))


def _cohort_revenue_by_age(spark: SparkSession, source: Source) -> DataFrame:
    conversions = read_conversions(spark, source).withColumn(
        "install_date", day("install_created")
    )
    return conversions.groupBy(*_COHORT_KEYS, "install_interval_day").agg(
        *sums(revenues="revenues_usd")
    )


def cohort_revenue_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each install cohort's revenue by age, with its total across all ages."""
    return to_output_types(
        _cohort_revenue_by_age(spark, source).withColumn(
            "revenues_total", group_total("revenues", _COHORT_KEYS)
        )
    )


def cohort_revenue_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each install cohort's revenue and cumulative revenue by age."""
    cumulative_revenue = running_sum("revenues", _COHORT_KEYS, ["install_interval_day"])
    return to_output_types(
        _cohort_revenue_by_age(spark, source).withColumn(
            "revenues_cum", cumulative_revenue
        )
    )
