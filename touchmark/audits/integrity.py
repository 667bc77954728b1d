"""Data quality and referential integrity checks for the assumptions that reports rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import day
from touchmark.functions.measures import or_default, sum_if, sums
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    starts_reengagement,
)
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.skew import salted_join
from touchmark.sources.tables import Source, Tables, open_tables, read_conversions

KNOWN_TYPES = (*ACTIVITY_TYPES, "update")

# For each log table, maps foreign key columns to the dimension tables they reference.
FOREIGN_KEYS = {
    "log_conversions": {
        "site_id": "sites",
        "campaign_id": "campaigns",
        "site_event_id": "site_events",
        "install_publisher_id": "publishers",
        "reengagement_publisher_id": "publishers",
    },
    "log_attributables": {
        "site_id": "sites",
        "campaign_id": "campaigns",
        "publisher_id": "publishers",
    },
    "log_attributions": {
        "site_id": "sites",
        "publisher_id": "publishers",
        "attributed_publisher_id": "publishers",
    },
}


def log_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct conversions, duplicates and violations of each data quality check per advertiser.

    ``lost_start`` counts rows that reference a re-engagement whose start row is missing or not flagged as a start.
    """
    conversions = read_conversions(spark, source)
    checks = {
        "no_user": ~all_not_null(USER_KEY),
        "no_time": ~all_not_null("log_created", "install_created"),
        "before_install": F.col("log_created") < F.col("install_created"),
        "wrong_age": F.col("install_interval_day")
        != F.datediff(day("log_created"), day("install_created")),
        "odd_type": ~or_default(has_type(*KNOWN_TYPES), False),
    }
    # Aggregate before the join to collapse the many rows with a null reengagement_id into one per advertiser.
    per_reengagement = (
        conversions.groupBy(
            "log_id",
            "advertiser_id",
            "reengagement_id",
            *(expr.alias(name) for name, expr in checks.items()),
        )
        .agg((F.count("*") - 1).alias("copies"))
        .groupBy("advertiser_id", "reengagement_id")
        .agg(
            F.count("*").alias("log_rows"),
            *sums("copies"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
    start_ids = deduplicate_conversions(conversions.filter(starts_reengagement())).toDF(
        "start_id"
    )
    orphan_count = sum_if(
        all_not_null("reengagement_id") & ~all_not_null("start_id"), "log_rows"
    )
    return (
        per_reengagement.join(
            start_ids, F.col("reengagement_id") == F.col("start_id"), "left"
        )
        .groupBy("advertiser_id")
        .agg(*sums("log_rows", "copies", *checks), orphan_count.alias("lost_start"))
    )


def _count_foreign_key_values(tables: Tables, table_name: str) -> DataFrame:
    """Count a log table's rows per foreign key column, key value and advertiser in a single scan."""
    dimension_by_column = F.create_map(
        *(F.lit(name) for pair in FOREIGN_KEYS[table_name].items() for name in pair)
    )
    return (
        tables[table_name]
        .unpivot(
            "advertiser_id", list(FOREIGN_KEYS[table_name]), "column_name", "key_id"
        )
        .filter(F.col("key_id") != 0)
        .groupBy("column_name", "key_id", "advertiser_id")
        .agg(F.count("*").alias("log_rows"))
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "dimension": dimension_by_column[F.col("column_name")],
            }
        )
    )


def _known_ids(tables: Tables, dimension: str) -> DataFrame:
    """Return a dimension's ids with their ``owner`` advertiser, which is null for ids shared by all tenants."""
    dimension_df = tables[dimension]
    owner = (
        F.col("advertiser_id")
        if "advertiser_id" in dimension_df.columns
        else F.lit(None)
    )
    return dimension_df.select(F.lit(dimension), "id", owner, F.lit(True)).toDF(
        "dimension", "key_id", "owner", "is_known"
    )


def dimension_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values in the logs that are missing from their dimension or belong to another tenant."""
    tables = open_tables(spark, source)
    dimensions = sorted(
        {dimension for keys in FOREIGN_KEYS.values() for dimension in keys.values()}
    )
    referenced_ids = reduce(
        DataFrame.unionByName,
        (_count_foreign_key_values(tables, name) for name in FOREIGN_KEYS),
    )
    known_ids = reduce(
        DataFrame.unionByName,
        (_known_ids(tables, dimension) for dimension in dimensions),
    )
    violation = F.when(~all_not_null("is_known"), "missing").when(
        F.col("owner") != F.col("advertiser_id"), "other_tenant"
    )
    return (
        referenced_ids.join(known_ids, ["dimension", "key_id"], "left")
        .withColumn("problem", violation)
        .filter(all_not_null("problem"))
        .groupBy("table_name", "column_name", "key_id", "problem")
        .agg(*sums("log_rows"))
    )


def attribution_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each attribution link against its conversion and count links by first failed check, or 'ok'."""
    tables = open_tables(spark, source)
    links = (
        tables["log_attributions"]
        .groupBy(
            "conversion_id",
            "advertiser_id",
            "publisher_id",
            "conversion_type",
            "conversion_created",
        )
        .agg(F.count("*").alias("links"))
    )
    conversions = deduplicate_conversions(
        tables["log_conversions"],
        F.col("advertiser_id").alias("owner"),
        "log_type",
        "log_created",
        F.col("log_status").eqNullSafe("approved").alias("is_approved"),
    ).withColumnRenamed("log_id", "conversion_id")
    validation_result = (
        F.when(~all_not_null("is_approved"), "orphan")
        .when(~F.equal_null("advertiser_id", "owner"), "other_tenant")
        .when(~F.equal_null("conversion_type", "log_type"), "other_type")
        .when(~F.equal_null("conversion_created", "log_created"), "other_time")
        .when(~F.col("is_approved"), "not_approved")
        .otherwise("ok")
    )
    return (
        salted_join(links, conversions, ["conversion_id"], "left")
        .groupBy("advertiser_id", "publisher_id", validation_result.alias("verdict"))
        .agg(*sums("links"), F.count_distinct("conversion_id").alias("conversions"))
    )
