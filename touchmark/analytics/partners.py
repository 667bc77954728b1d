"""Campaign and publisher performance and attribution metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.credit import ORGANIC, effective_publisher, is_assist
from touchmark.functions.dates import month_label
from touchmark.functions.measures import ratio, sums, sums_or_zero
from touchmark.functions.traffic import (
    USER_KEY,
    has_type,
    all_not_null,
    is_clean,
    is_paid_reengagement,
    is_production,
    starts_reengagement,
)
from touchmark.operators.aggregates import union_facts
from touchmark.operators.filters import deduplicate_conversions
from touchmark.operators.lookups import with_campaign_name, with_publisher_name
from touchmark.operators.propagation import propagate
from touchmark.operators.windows import group_total
from touchmark.session import checkpoint
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, Tables, open_tables


def campaign_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute touches, installs, spend, revenue, conversion rate, cost per install and ROAS per campaign."""
    tables = open_tables(spark, source)
    campaign_keys = ["advertiser_id", "campaign_id"]
    measures = ["impressions", "clicks", "installs", "costs", "revenues"]
    touches = (
        tables["log_attributables"]
        .filter(is_production())
        .groupBy(*campaign_keys)
        .agg(
            F.count_if(has_type("impression")).alias("impressions"),
            *sums("clicks", "costs"),
        )
    )
    conversions = (
        tables["log_conversions"]
        .filter(is_clean())
        .groupBy(*campaign_keys)
        .agg(*sums("installs", "costs", revenues="revenues_usd"))
    )
    return to_output_types(
        with_campaign_name(
            union_facts(touches, conversions)
            .groupBy(*campaign_keys)
            .agg(*sums_or_zero(*measures)),
            tables,
        ),
        *campaign_keys,
        "campaign_name",
        *measures,
        ratio("installs", "clicks").alias("installs_per_click"),
        ratio("costs", "installs").alias("cost_per_install"),
        ratio("revenues", "costs").alias("return_on_spend"),
    )


def top_publishers(spark: SparkSession, source: Source, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` paid publishers by revenue per app and month, with their previous month's rank."""
    tables = open_tables(spark, source)
    app_keys = ["advertiser_id", "site_id"]
    rank_window = Window.partitionBy(*app_keys, "month").orderBy(
        F.desc("revenues"), "publisher_id"
    )
    publisher_window = Window.partitionBy(*app_keys, "publisher_id").orderBy("month")
    ranked_last_month = F.lag("month").over(publisher_window) == F.add_months(
        "month", -1
    )
    ranks = (
        tables["log_conversions"]
        .filter(
            is_clean()
            & all_not_null(*app_keys, "log_created")
            & (effective_publisher() > 0)
        )
        .groupBy(
            *app_keys,
            month_label("log_created").alias("month"),
            effective_publisher().alias("publisher_id"),
        )
        .agg(
            *sums_or_zero(revenues="revenues_usd"),
            F.count_distinct(USER_KEY).alias("users"),
        )
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(ranked_last_month, F.lag("revenue_rank").over(publisher_window)),
        )
        .filter(F.col("revenue_rank") <= top_n)
        .transform(with_publisher_name, tables)
    )
    return to_output_types(
        ranks,
        *app_keys,
        "month",
        "revenue_rank",
        "publisher_id",
        "publisher_name",
        "revenues",
        "users",
        "previous_rank",
    )


def _paid_install_touches(tables: Tables) -> DataFrame:
    return tables["log_attributions"].filter(
        (F.col("conversion_type") == "install") & (F.col("publisher_id") > 0)
    )


def multi_touch_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each publisher's linear multi-touch attribution credit with its actual attributed installs.

    Credit for each install is split equally among the publishers that touched it.
    """
    tables = open_tables(spark, source)
    installs = deduplicate_conversions(
        tables["log_conversions"].filter(is_clean() & has_type("install")),
        "advertiser_id",
        "install_publisher_id",
    )
    touches = (
        _paid_install_touches(tables)
        .select(F.col("conversion_id").alias("log_id"), "publisher_id")
        .distinct()
    )
    # Pre-aggregate installs by number of contributing publishers, so only a few fractional credits are summed.
    installs_by_publisher_count = (
        touches.withColumn("touchers", F.count("*").over(Window.partitionBy("log_id")))
        .join(installs, "log_id")
        .groupBy("advertiser_id", "publisher_id", "touchers")
        .agg(
            F.count("*").alias("touched_installs"),
            F.count_if(F.col("touchers") == 1).alias("sole_installs"),
            F.count_if(F.col("publisher_id") == F.col("install_publisher_id")).alias(
                "won_installs"
            ),
        )
    )
    return installs_by_publisher_count.groupBy("advertiser_id", "publisher_id").agg(
        *sums("touched_installs", "sole_installs", "won_installs"),
        F.sum(ratio("touched_installs", "touchers")).alias("linear_installs"),
    )


def reengagement_credit_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the revenue reattributed from each install publisher to each re-engagement publisher."""
    tables = open_tables(spark, source)
    install_keys = ["advertiser_id", "install_publisher_id"]
    # Rows without a paid re-engagement form a null group, so one scan also yields each install publisher's total revenue.
    reengagement_cols = {
        name: F.when(is_paid_reengagement(), F.col(name))
        for name in (USER_KEY, "reengagement_publisher_id")
    }
    reattributed = (
        tables["log_conversions"]
        .filter(is_clean())
        .withColumns(reengagement_cols)
        .groupBy(*install_keys, "reengagement_publisher_id")
        .agg(
            F.count_distinct(USER_KEY).alias("users"),
            F.count_if(starts_reengagement()).alias("reengagements"),
            *sums_or_zero(revenues="revenues_usd"),
        )
        .withColumn(
            "share_of_source", ratio("revenues", group_total("revenues", install_keys))
        )
        .filter(is_paid_reengagement())
        .transform(
            with_publisher_name, tables, "install_publisher_id", "from_name", ORGANIC
        )
        .transform(
            with_publisher_name, tables, "reengagement_publisher_id", "to_name", ORGANIC
        )
    )
    label_cols = ["reengagement_publisher_id", "from_name", "to_name"]
    return to_output_types(
        reattributed,
        *install_keys,
        *label_cols,
        "users",
        "reengagements",
        "revenues",
        "share_of_source",
    )


def publisher_assist_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank each advertiser's publishers by their direct and indirect install assists.

    ``score`` is PageRank on a graph with edges from each attributed publisher to the publishers that assisted it.
    """
    assists = checkpoint(
        _paid_install_touches(open_tables(spark, source))
        .filter(is_assist() & all_not_null("advertiser_id"))
        .withColumnsRenamed(
            {"attributed_publisher_id": "source", "publisher_id": "target"}
        )
        .groupBy("advertiser_id", "source", "target")
        .agg(F.count("*").alias("assists"))
    )
    assist_share = ratio("assists", group_total("assists", ["advertiser_id", "source"]))
    scores = propagate(
        assists.withColumn("weight", damping * assist_share),
        "advertiser_id",
        iterations,
    )
    publisher_keys = ["advertiser_id", "publisher_id"]
    facts = union_facts(
        assists.select("advertiser_id", "target", "assists").toDF(
            *publisher_keys, "assists_given"
        ),
        assists.select("advertiser_id", "source", "assists").toDF(
            *publisher_keys, "assists_received"
        ),
        scores.toDF(*publisher_keys, "score"),
    )
    return facts.groupBy(*publisher_keys).agg(
        *sums("assists_given", "assists_received", "score")
    )
