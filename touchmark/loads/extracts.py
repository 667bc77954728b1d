"""Row-level extracts of the conversion log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import BATCH_CUTOFFS
from touchmark.functions.credit import ORGANIC, effective_publisher
from touchmark.functions.dates import day, month_label
from touchmark.functions.measures import sums_or_zero
from touchmark.functions.traffic import (
    USER_KEY,
    all_not_null,
    is_approved,
    is_clean,
    is_reengagement_activity,
)
from touchmark.operators.filters import (
    filter_by_advertiser,
    filter_by_window,
    build_batch_predicates,
    deduplicate_conversions,
)
from touchmark.operators.lookups import (
    LOCATION_COLUMNS,
    with_campaign_name,
    with_coordinates,
    with_country_name,
    with_publisher_name,
    with_region_name,
    with_site_event_name,
    with_site_name,
)
from touchmark.operators.merges import insert_if_absent
from touchmark.operators.ordering import add_row_numbers
from touchmark.params import DateWindow
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.catalog import publish_table
from touchmark.sources.handover import export_partitioned
from touchmark.sources.schemas import LOG_DATE, LOG_SORT_COLUMNS, to_output_types
from touchmark.sources.store import PARQUET, StoredTable, append_extract, write_extract
from touchmark.sources.tables import Source, open_tables, read_conversions, scan_table

LOADED = "loaded"

REENGAGEMENT_ORDER = (
    "site_id",
    "advertiser_id",
    "package_name",
    "reengagement_publisher_id",
    "reengagement_ad_network_id",
    "reengagement_interval_day",
    "log_id",
)


def conversion_log_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the raw log into ``output/conversions``, partitioned by day and deduplicated on ``log_id``.

    Rows missing a timestamp, advertiser or type go to ``output/quarantine`` with their ``outcome``. Rows that are
    already stored are skipped, so deliveries may overlap or repeat. Returns the counts of distinct input rows and
    dropped duplicates per day and outcome.
    """
    outcome = (
        F.when(~all_not_null("log_created"), "no_time")
        .when(~all_not_null("advertiser_id"), "no_advertiser")
        .when(~all_not_null("log_type"), "no_type")
        .otherwise(LOADED)
    )
    log_df = scan_table(spark, source, "log_conversions").withColumns(
        {LOG_DATE: day("log_created"), "outcome": outcome}
    )
    output = resolve_output_dir(spark, output, "conversion_log")
    is_valid = F.col("outcome") == LOADED
    valid_df = log_df.filter(is_valid).drop("outcome")
    invalid_df = log_df.filter(~is_valid).withColumn(
        "received_month", month_label("log_received")
    )
    insert_if_absent(
        StoredTable(spark, f"{output}/conversions", LOG_DATE, sort_by=LOG_SORT_COLUMNS),
        valid_df,
        ["log_id"],
    )
    insert_if_absent(
        StoredTable(spark, f"{output}/quarantine", "received_month"),
        invalid_df,
        ["log_id"],
    )
    return log_df.groupBy(LOG_DATE, "outcome").agg(
        F.count_distinct("log_id").alias("stored_rows"),
        (F.count("*") - F.count_distinct("log_id")).alias("dropped_copies"),
    )


def tenant_log_extracts(
    spark: SparkSession,
    source: Source,
    advertiser_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export clean conversions partitioned by advertiser, enriched with dimension names and coordinates.

    The partition path is always ``output/advertiser_id=<id>``. With ``advertiser_id``, only that advertiser's
    partition is overwritten. Returns the rows of all partitions.
    """
    tables = open_tables(spark, source)
    conversions = filter_by_advertiser(tables["log_conversions"], advertiser_id)
    fact_columns = ["advertiser_id", "log_created", "log_type"]
    lookup_keys = [
        "site_id",
        "campaign_id",
        "site_event_id",
        effective_publisher().alias("publisher_id"),
        *LOCATION_COLUMNS,
    ]
    enriched_df = (
        deduplicate_conversions(
            conversions.filter(is_clean() & all_not_null("advertiser_id")),
            *fact_columns,
            *lookup_keys,
            "revenues_usd",
        )
        .transform(with_site_name, tables)
        .transform(with_campaign_name, tables)
        .transform(with_site_event_name, tables)
        .transform(with_publisher_name, tables, default=ORGANIC)
        .transform(with_country_name, tables)
        .transform(with_region_name, tables)
        .transform(with_coordinates, tables)
    )
    name_columns = [
        "site_name",
        "campaign_name",
        "site_event_name",
        "publisher_name",
        "country_name",
        "region_name",
    ]
    export_df = to_output_types(
        enriched_df,
        "log_id",
        *fact_columns,
        *name_columns,
        "latitude",
        "longitude",
        "revenues_usd",
    )
    output = resolve_output_dir(spark, output, "tenant_extracts")
    paths = export_partitioned(
        export_df,
        output,
        "advertiser_id",
        PARQUET,
        None if advertiser_id is None else [advertiser_id],
    )
    reader = spark.read.schema(export_df.schema).options(
        basePath=output, pathGlobFilter="*.parquet"
    )
    return reader.parquet(*paths).select(*export_df.columns)


def sort_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all re-engagement activity with row numbers, globally sorted when the files are read in name order."""
    activity = (
        read_conversions(spark, source)
        .filter(is_reengagement_activity())
        .select(*REENGAGEMENT_ORDER)
    )
    numbered_df = to_output_types(add_row_numbers(activity, REENGAGEMENT_ORDER))
    return write_extract(
        numbered_df, resolve_output_dir(spark, output, "sorted_reengagement")
    ).read()


def revenue_rows(conversions: DataFrame, window: DateWindow) -> DataFrame:
    """Return the approved payments and refunds within a date window."""
    transactions = filter_by_window(conversions, window).filter(
        is_approved() & (F.col("revenues_usd") != 0)
    )
    return to_output_types(
        transactions,
        "log_id",
        "advertiser_id",
        "site_id",
        USER_KEY,
        "log_created",
        "revenues_usd",
    )


def append_revenue_extract(
    spark: SparkSession, source: Source, window: DateWindow, output: str
) -> DataFrame:
    """Append a window's :func:`revenue_rows` to the extract in ``output``, creating it if needed, and return it.

    Rows are not deduplicated, so overlapping windows produce duplicates.
    """
    return append_extract(
        revenue_rows(read_conversions(spark, source), window), output
    ).read()


def append_and_publish(conversions: DataFrame, output: str, name: str) -> DataFrame:
    """Append a batch's approved conversions to the date-partitioned extract in ``output`` and publish the full extract.

    The extract is created if needed, and existing rows are neither copied nor rewritten. Returns the published table.
    """
    extract = StoredTable(
        conversions.sparkSession, output, LOG_DATE, sort_by=LOG_SORT_COLUMNS
    )
    extract.append(
        conversions.filter(is_approved()).withColumn(LOG_DATE, day("log_created"))
    )
    return publish_table(extract, name)


def publish_appended_extract(
    spark: SparkSession,
    source: Source,
    cutoffs: Sequence[date | str] = BATCH_CUTOFFS,
    name: str = "approved_conversions",
    output: str | None = None,
) -> DataFrame:
    """Backfill a new extract with :func:`append_and_publish` in arrival order, starting a batch on each cutoff date.

    Returns the daily row count, user count and revenue of the table ``name`` after each ``batch``.
    """
    conversions = read_conversions(spark, source)
    output = resolve_output_dir(spark, output, name)
    snapshots = []
    if StoredTable(spark, output).version is not None:
        raise FileExistsError(
            f"{output} already holds an extract; a backfill would store its rows twice"
        )
    for batch_id, is_in_batch in enumerate(
        build_batch_predicates("log_received", cutoffs), start=1
    ):
        grouped_by_day = append_and_publish(
            conversions.filter(is_in_batch), output, name
        ).groupBy(LOG_DATE)
        daily_metrics = grouped_by_day.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(USER_KEY).alias("users"),
            *sums_or_zero(revenues="revenues_usd"),
        )
        snapshots.append(
            checkpoint(
                to_output_types(daily_metrics, F.lit(batch_id).alias("batch"), "*")
            )
        )
    return reduce(DataFrame.unionByName, snapshots)
