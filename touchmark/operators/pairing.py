"""Pre-aggregated many-to-many joins between two logs.

Reports count every pair of matching rows, so duplicates fan out. These joins never materialize the pairs: each
side is first aggregated to counts or sums per key, and the counts are multiplied after the join. A user
or ID with millions of rows therefore enters the join as only a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import or_default, sums
from touchmark.functions.traffic import USER_KEY, all_not_null, starts_reengagement
from touchmark.operators.skew import salted_join

# A cloned device can have installs in thousands of cohorts, each of which joins to all its activity days. Users in
# more cohorts than this are salted across several tasks.
_COHORTS_PER_TASK = 25


def _count_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*dict.fromkeys(keys)).agg(F.count("*").alias(name))


def pair_links_with_conversions(
    links: DataFrame, conversions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count matching link-conversion ``pairs`` within each advertiser, grouped by the links' ``keys``."""
    join_keys = ["advertiser_id", "conversion_id"]
    link_counts = _count_rows(links, [*join_keys, *keys], "link_rows")
    conversion_counts = _count_rows(
        conversions.withColumnRenamed("log_id", "conversion_id"), join_keys, "copies"
    )
    pair_count = F.sum(F.col("link_rows") * F.col("copies")).alias("pairs")
    return link_counts.join(conversion_counts, join_keys).groupBy(*keys).agg(pair_count)


def pair_installs_with_activity(
    installs: DataFrame, activity: DataFrame, cohort_keys: Sequence[str]
) -> DataFrame:
    """Sum users' ``installs``, ``events`` and ``revenues`` by install cohort and days since install.

    Days since install are returned as ``cohort_interval_day``. A user with two install rows contributes all their
    activity twice.
    """
    join_keys = ["advertiser_id", USER_KEY]
    # The filter drops only rows that cannot match. It makes the join and its hot-key detection read the same
    # rows and columns, so that they share one scan.
    can_match = all_not_null(*join_keys) & (F.col("install_rows") > 0)
    install_counts = _count_rows(
        installs, [*join_keys, *cohort_keys], "install_rows"
    ).filter(can_match)
    daily_activity = activity.groupBy(
        *join_keys, F.col("install_interval_day").alias("cohort_interval_day")
    ).agg(*sums("installs", "events", revenues="revenues_usd"))
    return (
        salted_join(
            install_counts,
            daily_activity,
            join_keys,
            rows_per_task=_COHORTS_PER_TASK,
            spread_by=cohort_keys,
        )
        .groupBy(*cohort_keys, "cohort_interval_day")
        .agg(
            *(
                F.sum(F.col(m) * F.col("install_rows")).alias(m)
                for m in ("installs", "events", "revenues")
            )
        )
    )


def pair_reengagements_with_activity(
    starts: DataFrame, activity: DataFrame, cohort_keys: Sequence[str]
) -> DataFrame:
    """Aggregate re-engagement activity by the start events' ``cohort_keys`` and ``cohort_interval_day``.

    A start event with no matching activity still produces a row, on day 0 with all measures zero.
    """
    join_keys = ["advertiser_id", "reengagement_id"]
    touch_type = F.col("reengagement_attributable_type")
    measures = {
        "view_through_reengagements": F.count_if(
            starts_reengagement() & (touch_type == "impression")
        ),
        "click_through_reengagements": F.count_if(
            starts_reengagement() & (touch_type == "click")
        ),
        "reengagements": F.sum("is_reengagement"),
        "revenues": F.sum("revenues_usd"),
    }
    start_counts = _count_rows(
        starts.withColumn("reengagement_id", F.col("log_id")),
        [*join_keys, *cohort_keys],
        "copies",
    )
    daily_activity = activity.groupBy(*join_keys, "reengagement_interval_day").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        start_counts.join(daily_activity, join_keys, "left")
        .groupBy(
            *cohort_keys,
            or_default("reengagement_interval_day", 0).alias("cohort_interval_day"),
        )
        .agg(
            *(
                F.sum(or_default(name, 0) * F.col("copies")).alias(name)
                for name in measures
            )
        )
    )
