"""Global sorting and row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.session import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33

# File names use a five-digit partition ID, so files from more partitions than this would not sort correctly by name.
_MAX_PARTITIONS = 100_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Sort rows ascending, nulls first, and number them from 1 in a new first column.

    Output partitions are in sort order, as are the files written from them. Ties are broken by input
    partition ID, which lets range partitioning split a large run of equal rows.
    """
    tagged_df = df.withColumn("origin", F.spark_partition_id())
    sort_keys = [*order_by, "origin"]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= _MAX_PARTITIONS:
        sorted_df = tagged_df.orderBy(*sort_keys)
    else:
        sorted_df = tagged_df.repartitionByRange(
            _MAX_PARTITIONS, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    # Range boundaries are resampled on each run, so checkpoint to count and number the same partitions.
    sorted_df = checkpoint(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offsets = F.lit(np.fromiter(cumulative_sizes, np.int64))
    row_number = (
        offsets[partition_id]
        + F.col("place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
        + 1
    )
    return sorted_df.select(row_number.alias(name), *df.columns)
