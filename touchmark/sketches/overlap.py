"""Approximate conversion overlap between publishers, using theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.traffic import all_not_null
from touchmark.operators.windows import group_total
from touchmark.sources.tables import Source, open_tables

# A theta sketch of 2 ** 14 hashes takes about 128 KB. It is exact up to that many ids, and has a standard error of
# 0.8 percent at higher cardinalities.
THETA_BITS = 14

# A publisher is large if it has at least 1 / MAX_LARGE_PUBLISHERS of its advertiser's attribution links. This caps
# the large publishers per advertiser, which bounds the number of pairs regardless of log size.
MAX_LARGE_PUBLISHERS = 100


def approx_publisher_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the conversion union and intersection sizes for each pair of an advertiser's large publishers.

    The self-join is on sketches rather than attribution rows, so conversions with many touches cause no fan-out.
    """
    large_publishers_df = (
        open_tables(spark, source)["log_attributions"]
        .filter(
            all_not_null("advertiser_id", "conversion_id") & (F.col("publisher_id") > 0)
        )
        .groupBy("advertiser_id", "publisher_id")
        .agg(
            F.count("*").alias("links"),
            F.theta_sketch_agg("conversion_id", THETA_BITS).alias("conversions"),
        )
        .withColumn("all_links", group_total("links", ["advertiser_id"]))
        .filter(F.col("links") * MAX_LARGE_PUBLISHERS >= F.col("all_links"))
        .select("advertiser_id", "publisher_id", "conversions")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        large_publishers_df.toDF("advertiser_id", "publisher_a", "a")
        .join(
            large_publishers_df.toDF("advertiser_id", "publisher_b", "b"),
            "advertiser_id",
        )
        .filter(F.col("publisher_a") < F.col("publisher_b"))
        .withColumn("approx_either", union_size)
        .withColumn("approx_both", F.least(intersection_size, "approx_either"))
        .drop("a", "b")
    )
