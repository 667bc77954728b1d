"""Forecast retention with a power-law curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.defaults import REPORT_WINDOW
from touchmark.functions.traffic import USER_KEY, has_type, all_not_null, is_clean
from touchmark.operators.filters import filter_by_window
from touchmark.params import DateWindow
from touchmark.sources.tables import Source, read_conversions


def retention_curve_fit(
    spark: SparkSession,
    source: Source,
    window: DateWindow = REPORT_WINDOW,
    max_age_days: int = 30,
    min_points: int = 5,
) -> DataFrame:
    """Fit ``rate = day1_rate * day ** b`` to the retention of installs in a window, per app and publisher.

    Uses log-log least squares regression. ``doubling_factor``, ``2 ** b``, is the factor by which retention changes
    when the days since install double, and ``day90_rate`` is the projected day-90 retention.
    """
    cohort_keys = ["advertiser_id", "site_id", "install_publisher_id"]
    age = F.col("install_interval_day")
    # Also count every row under age 0 to get the cohort size from the same scan.
    ages = F.when(
        has_type("open") & age.between(1, max_age_days), F.array(F.lit(0), age)
    ).otherwise(F.lit([0]))
    log_rate = F.log(F.col("users") / F.col("cohort_users"))
    log_age = F.log("age")
    intercept = F.regr_intercept(log_rate, log_age)
    slope = F.regr_slope(log_rate, log_age)
    return (
        filter_by_window(read_conversions(spark, source), window, "install_created")
        .filter(is_clean() & all_not_null(USER_KEY))
        .withColumn("age", F.explode(ages))
        .groupBy(*cohort_keys, "age")
        .agg(F.count_distinct(USER_KEY).alias("users"))
        .withColumn(
            "cohort_users", F.max("users").over(Window.partitionBy(*cohort_keys))
        )
        .filter(F.col("age") > 0)
        .groupBy(*cohort_keys, "cohort_users")
        .agg(
            F.count("*").alias("points"),
            F.exp(intercept).alias("day1_rate"),
            F.pow(2, slope).alias("doubling_factor"),
            (F.exp(intercept) * F.pow(90, slope)).alias("day90_rate"),
        )
        .filter(F.col("points") >= min_points)
    )
