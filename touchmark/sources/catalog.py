"""Publish stored extracts to the catalog so BI tools can query them by name. No data is copied."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchmark.sources.store import NULL_PARTITION, StoredTable

DEFAULT_NAMESPACE = "default"

# Catalog comment that identifies views created by this module.
_VIEW_COMMENT = "A published extract"


def table_name(name: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Return the qualified, quoted table name. Both parts must be plain identifiers."""
    for part in (namespace, name):
        if not re.fullmatch(r"\w+", part, re.ASCII):
            raise ValueError(f"{part!r} is not a valid catalog name")
    return f"`{namespace}`.`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _get_published_type(spark: SparkSession, table: str) -> str | None:
    """Return 'TABLE' or 'VIEW' for a published extract, or None if the name is unused. Raise for any other object."""
    if not spark.catalog.tableExists(table):
        return None
    metadata = spark.catalog.getTable(table)
    if metadata.tableType == "EXTERNAL":
        return "TABLE"
    if metadata.tableType == "VIEW" and metadata.description == _VIEW_COMMENT:
        return "VIEW"
    raise ValueError(f"{table} exists and is not a published extract")


def register_external_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Create or update the external ``table`` to point to the Parquet files in ``location``.

    If the schema is unchanged this is a single catalog update, so readers see either the old rows or the
    new ones. Managed tables and views not created by this module are never replaced.
    """
    existing_type = _get_published_type(spark, table)
    if (
        existing_type == "TABLE"
        and spark.table(table).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
        return
    if existing_type:
        spark.sql(f"DROP {existing_type} {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def _publish_as_view(extract: StoredTable, name: str, namespace: str) -> None:
    """Publish a multi-directory extract as a view that filters a backing table to the committed directories.

    The filter uses only partition columns, so other directories are never scanned, and filters on the extract's own
    partition column prune as usual. Replacing the view is a single catalog update.
    """
    spark = extract.spark
    schema = extract.version.schema
    view = table_name(name, namespace)
    existing_type = _get_published_type(spark, view)
    layout_hash = hashlib.sha256(
        f"{extract.path} {schema.simpleString()}".encode()
    ).hexdigest()[:12]
    backing_table = table_name(f"{name}_files_{layout_hash}", namespace)
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_cols = ["write", *filter(None, [extract.partition_by])]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({columns_ddl}, `write` string) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_cols))}) LOCATION {_quote_literal(extract.path)}"
    )
    spark.catalog.recoverPartitions(backing_table)

    dir_expr = " || '/' || ".join(
        f"{_quote_literal(column + '=')} || coalesce(string({_quote_identifier(column)}), '{NULL_PARTITION}')"
        for column in partition_cols
    )
    committed_dirs = ", ".join(map(_quote_literal, extract.version.folders)) or "NULL"
    if existing_type == "TABLE":
        spark.sql(f"DROP TABLE {view}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT '{_VIEW_COMMENT}' AS "
        f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {backing_table} WHERE {dir_expr} IN ({committed_dirs})"
    )


def publish_table(
    extract: StoredTable, name: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Publish the extract's current version as ``name``, replacing any earlier one, and return it as a DataFrame.

    Partitioned and appended extracts are supported. Later changes are visible only after publishing again.
    """
    table = table_name(name, namespace)
    if extract.version is None:
        raise FileNotFoundError(f"nothing has been committed to {extract.path}")
    if extract.partition_by is None and len(extract.locations) == 1:
        register_external_table(
            extract.spark, table, extract.locations[0], extract.version.schema
        )
    else:
        _publish_as_view(extract, name, namespace)
    return extract.spark.table(table)
