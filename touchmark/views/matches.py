"""Views of the dimension lookups and log-to-log joins used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchmark.functions.traffic import USER_KEY, has_type, starts_reengagement
from touchmark.operators.lookups import (
    with_campaign_name,
    with_coordinates,
    with_country_name,
    with_publisher_name,
    with_region_name,
    with_site_name,
)
from touchmark.operators.pairing import (
    pair_installs_with_activity,
    pair_links_with_conversions,
    pair_reengagements_with_activity,
)
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, open_tables, read_conversions


def install_publisher_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversion with its install publisher's name, or null if organic or unknown."""
    tables = open_tables(spark, source)
    enriched_df = with_publisher_name(
        tables["log_conversions"], tables, "install_publisher_id"
    )
    return enriched_df.select("log_id", "install_publisher_id", "publisher_name")


def named_touches(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich ad touches with the names visible to their advertiser: its own app and campaign, and active publishers."""
    tables = open_tables(spark, source)
    return (
        tables["log_attributables"]
        .transform(with_site_name, tables)
        .transform(with_campaign_name, tables)
        .transform(with_publisher_name, tables, active_only=True)
        .select(
            "advertiser_id",
            "log_created",
            "site_name",
            "campaign_name",
            "publisher_name",
            "clicks",
        )
    )


def named_links(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich attribution links with the names of the touch publisher and the attributed publisher."""
    tables = open_tables(spark, source)
    return (
        tables["log_attributions"]
        .transform(with_publisher_name, tables)
        .transform(
            with_publisher_name,
            tables,
            "attributed_publisher_id",
            "attributed_publisher_name",
        )
        .select("conversion_id", "publisher_name", "attributed_publisher_name")
    )


def located_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich conversions with their country, region and coordinates."""
    tables = open_tables(spark, source)
    return (
        tables["log_conversions"]
        .transform(with_country_name, tables)
        .transform(with_region_name, tables)
        .transform(with_coordinates, tables)
        .select(
            "log_id",
            "country_name",
            "region_name",
            "postal_code",
            "latitude",
            "longitude",
        )
    )


def link_conversion_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count the joined link-conversion row pairs per conversion and touch publisher."""
    tables = open_tables(spark, source)
    keys = ["advertiser_id", "conversion_id", "publisher_id"]
    return pair_links_with_conversions(
        tables["log_attributions"], tables["log_conversions"], keys
    )


def user_value_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's contribution to the install cohort curves by age, for users with an install row."""
    conversions = read_conversions(spark, source)
    installs = conversions.filter(has_type("install"))
    return to_output_types(
        pair_installs_with_activity(installs, conversions, ["advertiser_id", USER_KEY])
    )


def reengagement_value_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return each re-engagement's contribution to the re-engagement cohort curves by age."""
    conversions = read_conversions(spark, source)
    reengagements = conversions.filter(starts_reengagement())
    return to_output_types(
        pair_reengagements_with_activity(
            reengagements, conversions, ["advertiser_id", "reengagement_id"]
        )
    )
