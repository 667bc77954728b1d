"""Shared operator helpers for reading tables, building document keys and applying Python UDFs to text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Broadcast row limit: tens of megabytes for a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

# Matches a word in any script. Listing a-z first skips the Unicode category lookup for most lowercase text.
WORD_PATTERN = r"[a-z\p{L}\p{N}\p{M}]++"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def or_empty(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a join and sort key from ``doc_id`` and ``text`` that orders by id, nulls last.

    The key is never null, and the text hash distinguishes documents with duplicate or missing ids.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64(or_empty("text")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(
    df: DataFrame, size: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``size`` is within ``limit``; otherwise return it unchanged."""
    return F.broadcast(df) if size <= limit else df


def map_texts(
    func: Callable[[str], object], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to each full text, treating null as empty and replacing invalid UTF-8 with U+FFFD.

    Texts are transferred in Arrow batches and decoded one at a time.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or "") for value in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(F.make_valid_utf8(text))
