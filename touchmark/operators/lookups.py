"""Lookups that enrich rows with names and other dimension attributes.

Every lookup is a left join on a unique key, so it neither adds nor drops rows. None uses a broadcast hint:
Spark broadcasts a dimension while its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
shuffles it otherwise. Callers aggregate by id first wherever they can, so the fact side is small as well.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import or_default
from touchmark.sources.tables import Tables

LOCATION_COLUMNS = ("country_code", "region_code", "postal_code")


def lookup(
    rows: DataFrame, dimension: DataFrame, on: Mapping[str, str], **attributes: str
) -> DataFrame:
    """Left-join attributes from a dimension; they are null where no dimension row matches.

    Both ``on`` and ``attributes`` map a column name on the ``rows`` side to the corresponding dimension column.
    """
    projected = dimension.select(
        *(
            F.col(dim_col).alias(alias)
            for alias, dim_col in {**on, **attributes}.items()
        )
    )
    return rows.join(projected, list(on), "left")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, keeping only the left side's key columns. Null keys match each other, as in ``groupBy``."""
    # Struct equality is null-safe for each field.
    left, right = (side.withColumn("group", F.struct(*keys)) for side in (left, right))
    return left.join(right.drop(*keys), "group", how).drop("group")


def _with_name(
    rows: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    name: str,
    default: str | None = None,
) -> DataFrame:
    enriched = lookup(rows, dimension, on, **{name: "name"})
    return (
        enriched
        if default is None
        else enriched.withColumn(name, or_default(name, default))
    )


def _tenant_join_keys(key: str) -> dict[str, str]:
    """Return join keys that include the advertiser, so one tenant's names cannot leak into another's reports."""
    return {"advertiser_id": "advertiser_id", key: "id"}


def with_site_name(
    rows: DataFrame, tables: Tables, name: str = "site_name"
) -> DataFrame:
    """Add the app name, if the app belongs to the row's advertiser."""
    return _with_name(rows, tables["sites"], _tenant_join_keys("site_id"), name)


def with_campaign_name(
    rows: DataFrame,
    tables: Tables,
    name: str = "campaign_name",
    default: str | None = None,
) -> DataFrame:
    """Add the campaign name, if the campaign belongs to the row's advertiser."""
    return _with_name(
        rows, tables["campaigns"], _tenant_join_keys("campaign_id"), name, default
    )


def with_site_event_name(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the in-app event name, if the event belongs to the row's advertiser."""
    return _with_name(
        rows,
        tables["site_events"],
        _tenant_join_keys("site_event_id"),
        "site_event_name",
    )


def with_publisher_name(
    rows: DataFrame,
    tables: Tables,
    key: str = "publisher_id",
    name: str = "publisher_name",
    default: str | None = None,
    active_only: bool = False,
) -> DataFrame:
    """Add the publisher name for the id in column ``key``.

    With ``active_only``, rows of inactive publishers are kept but treated as unmatched.
    """
    publishers = tables["publishers"]
    if active_only:
        publishers = publishers.filter(F.col("status") == "active")
    return _with_name(rows, publishers, {key: "id"}, name, default)


def with_country_name(
    rows: DataFrame, tables: Tables, name: str = "country_name"
) -> DataFrame:
    """Add the country name, joining on the country code."""
    return _with_name(rows, tables["countries"], {"country_code": "code"}, name)


def with_region_name(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the region name, joining on the region code, which is unique across countries."""
    return _with_name(rows, tables["regions"], {"region_code": "code"}, "region_name")


def with_coordinates(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add latitude and longitude. A postal code is only unique within its country and region."""
    join_keys = dict(zip(LOCATION_COLUMNS, LOCATION_COLUMNS))
    return lookup(
        rows,
        tables["postal_codes"],
        join_keys,
        latitude="latitude",
        longitude="longitude",
    )
