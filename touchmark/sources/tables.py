"""Resolve and read the input tables for jobs.

Every job takes a ``source``: either a directory that holds one ``<table>.parquet`` file or directory per table,
or a mapping from table names to arbitrary DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchmark.sources.schemas import SCHEMAS, check_schema

Tables = Mapping[str, DataFrame]
Source = str | Tables


class LazyTables(Mapping):
    """A mapping of input tables, each opened on first access and then reused across query plans."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the source's tables by name. Parquet is read with its declared schema, without schema inference."""
    if isinstance(source, Mapping):
        return source
    return LazyTables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        )
    )


def catalog_tables(
    spark: SparkSession, log_namespace: str, dimension_namespace: str
) -> Tables:
    """Return a source backed by catalog tables, with the logs in one namespace and all other tables in another."""

    def open_table(name: str) -> DataFrame:
        namespace = log_namespace if name.startswith("log_") else dimension_namespace
        return spark.table(f"{namespace}.{name}")

    return LazyTables(open_table)


def read_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the conversion log, the only input that most jobs need."""
    return open_tables(spark, source)["log_conversions"]


def scan_table(
    spark: SparkSession, source: Source, name: str = "log_conversions"
) -> DataFrame:
    """Read a table after validating that it has every declared column with the declared type.

    A plain read with an explicit schema would fill a missing column with nulls. Load jobs use this instead, so
    they fail on upstream schema drift before writing anything.
    """
    df = (
        source[name]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )
    check_schema(df.schema, SCHEMAS[name], name, allow_extra=True)
    return df.select(*SCHEMAS[name].names)
