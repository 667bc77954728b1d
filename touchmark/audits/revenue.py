"""Reconciliation of reported revenue against logged revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import day
from touchmark.functions.measures import or_default, sum_if, sum_or_zero, sums_or_zero
from touchmark.functions.traffic import (
    ACTIVITY_TYPES,
    USER_KEY,
    has_type,
    all_not_null,
    is_approved,
    is_clean,
    is_production,
)
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each advertiser's daily logged revenue into the amount each filter excludes and the amount reported.

    ``from_copies`` is the part of the reported revenue that comes from duplicate rows.
    """
    category = (
        F.when(~or_default(is_approved(), False), "unapproved")
        .when(~or_default(is_production(), False), "debug_or_test")
        .when(~or_default(has_type(*ACTIVITY_TYPES), False), "other_type")
        .otherwise("reported")
    )
    # Only reported rows with nonzero revenue are grouped by id to detect duplicates; the rest are combined map-side.
    needs_duplicate_check = (F.col("fate") == "reported") & (F.col("revenues_usd") != 0)
    amounts = (
        read_conversions(spark, source)
        .withColumns({"date": day("log_created"), "fate": category})
        .groupBy(
            "advertiser_id",
            "date",
            "fate",
            F.when(needs_duplicate_check, F.col("log_id")).alias("log_id"),
        )
        .agg(
            F.sum("revenues_usd").alias("amount"),
            (F.sum("revenues_usd") - F.max("revenues_usd")).alias("repeated"),
        )
    )
    categories = ("unapproved", "debug_or_test", "other_type", "reported")
    return to_output_types(
        amounts.groupBy("advertiser_id", "date").agg(
            sum_or_zero("amount").alias("logged"),
            *(
                sum_if(F.col("fate") == name, "amount").alias(name)
                for name in categories
            ),
            sum_if(all_not_null("log_id"), "repeated").alias("from_copies"),
        )
    )


def repeated_install_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with multiple install rows and the revenue that the cohort curves overcount as a result."""
    is_install = has_type("install")
    return to_output_types(
        read_conversions(spark, source)
        .filter(
            is_clean()
            & all_not_null("advertiser_id", USER_KEY)
            & (is_install | (F.col("revenues_usd") != 0))
        )
        .groupBy("advertiser_id", USER_KEY)
        .agg(
            F.count_if(is_install).alias("install_rows"),
            F.count_distinct(F.when(is_install, F.col("log_id"))).alias(
                "distinct_installs"
            ),
            *sums_or_zero(revenues="revenues_usd"),
        )
        .filter(F.col("install_rows") > 1)
        .withColumn("excess_revenues", F.col("revenues") * (F.col("install_rows") - 1))
    )
