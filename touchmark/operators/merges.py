"""Exactly-once merges of a batch into stored tables.

Scheduled loads and streaming jobs share these operations. Each is idempotent for a given batch, so a batch can
be replayed after a failure at any point. Tables are partitioned by time, and only the partitions that a batch changes
are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import sums
from touchmark.functions.traffic import USER_KEY, all_not_null
from touchmark.operators.aggregates import diff_row_counts
from touchmark.session import checkpoint
from touchmark.sources.schemas import widen_decimals
from touchmark.sources.store import StoredTable

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of keys to broadcast per batch.
MAX_BROADCAST_KEYS = 1_000_000

# An index with this many batch folders is compacted into one folder with one entry per key.
MAX_INDEX_FOLDERS = 30


def last_batch(table: StoredTable) -> int:
    """Return the ID of the last batch committed to the table, or -1 if there is none."""
    return table.notes.get("batch", -1)


def has_batch(table: StoredTable, batch: int) -> bool:
    """Return whether the batch is already committed to the table. Batch IDs must be increasing."""
    return batch <= last_batch(table)


def read_merge_candidates(
    table: StoredTable, df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Read a superset of the stored rows that match a row of ``df`` on partition and ``key``.

    Most of a batch falls in the newest partition, with a few late-arriving rows in each of many older partitions.
    Keys for the partitions with the fewest incoming rows are broadcast, up to ``max_keys``, so that those
    partitions are filtered during the scan instead of being shuffled in full.
    """
    sizes = table.partitions_of(df)
    by_size = sorted(sizes, key=sizes.get)
    sparse = [
        name
        for name, total in zip(by_size, accumulate(map(sizes.get, by_size)))
        if total <= max_keys
    ]
    keys_df = F.broadcast(df.filter(table.belongs_in(sparse)).select(key))
    filtered_df = table.read(sparse).join(keys_df, key, "left_semi")
    dense = by_size[len(sparse) :]
    return filtered_df.unionByName(table.read(dense)) if dense else filtered_df


def insert_if_absent(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Deduplicate ``df`` on ``keys`` and append the rows not already stored. The first key must be non-null.

    Rows with equal keys must be exact duplicates. They then share a partition, so only the batch's own partitions
    are searched, and a duplicate is detected no matter how late it arrives. For the same reason a partially written
    batch can safely be retried, so files are written directly to each partition's single folder.
    """
    # Rows are deduplicated within each task before the shuffle, which the anti-join reuses since it has the same key.
    dedup_key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    new_df = df.withColumn("identity", dedup_key).dropDuplicates(["identity"])
    if table.version is not None:
        new_df = new_df.join(
            read_merge_candidates(table, df, keys[0]).select(
                dedup_key.alias("identity")
            ),
            "identity",
            "left_anti",
        )
    table.extend(new_df.drop("identity"))


def merge_totals(
    table: StoredTable,
    increments: DataFrame,
    measures: Sequence[str],
    batch: int,
    finalize: Transform | None = None,
) -> None:
    """Add ``measures`` to the stored totals, grouping by the remaining columns of ``increments``.

    ``finalize`` may add derived columns; it receives all rows of every changed partition.
    """
    if has_batch(table, batch):
        return
    keys = [name for name in increments.columns if name not in measures]
    if table.version is not None:
        existing_df = table.read(table.partitions_of(increments))
        increments = increments.unionByName(existing_df.select(*increments.columns))
    totals_df = widen_decimals(increments.groupBy(*keys).agg(*sums(*measures)))
    table.replace_partitions(
        finalize(totals_df) if finalize else totals_df, batch=batch
    )


def merge_user_totals(
    table: StoredTable,
    state_table: StoredTable,
    df: DataFrame,
    measures: Sequence[str],
    batch: int,
    finalize: Transform | None = None,
) -> None:
    """Merge like :func:`merge_totals`, also maintaining exact distinct ``users`` and ``payers`` across batches.

    Besides keys and measures, ``df`` has the user key and a ``paid`` flag. ``state_table`` tracks which users have
    been counted in each group. It is the larger of the two tables, and is append-only.
    """
    if has_batch(state_table, batch):
        return
    if last_batch(table) not in (last_batch(state_table), batch):
        raise ValueError(
            f"batch {last_batch(table)} was stopped halfway; apply it again before batch {batch}"
        )
    keys = [name for name in df.columns if name not in (*measures, USER_KEY, "paid")]
    # A user's status within a group never decreases: 0 is unseen, 1 is active and 2 is paying.
    status = F.when(~all_not_null(USER_KEY), 0).when(F.col("paid"), 2).otherwise(1)
    updates_df = df.select(
        *keys, USER_KEY, *measures, status.alias("standing"), F.lit(0).alias("counted")
    )
    if state_table.version is not None:
        state_df = read_merge_candidates(state_table, df, USER_KEY).withColumnRenamed(
            "standing", "counted"
        )
        updates_df = updates_df.unionByName(state_df, allowMissingColumns=True)
    users = checkpoint(
        updates_df.groupBy(*keys, USER_KEY)
        .agg(
            F.max("standing").alias("standing"),
            F.max("counted").alias("counted"),
            *sums(*measures),
        )
        .filter(all_not_null("standing"))
    )

    def flag_new_status(level: int) -> Column:
        return ((F.col("standing") >= level) & (F.col("counted") < level)).cast(
            "bigint"
        )

    # Commit totals first: after a failure in between, the replay computes the same changes and only appends the state.
    increments = users.select(
        *keys,
        flag_new_status(1).alias("users"),
        flag_new_status(2).alias("payers"),
        *measures,
    )
    merge_totals(table, increments, ["users", "payers", *measures], batch, finalize)
    state_table.append(
        users.filter(F.col("standing") > F.col("counted")).select(
            *keys, USER_KEY, "standing"
        ),
        batch=batch,
    )


def _select_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Select a checkpointed DataFrame's join keys, broadcasting small sets to avoid shuffling the other side."""
    return (
        F.broadcast(df.select(key))
        if df.count() <= MAX_BROADCAST_KEYS
        else df.select(key)
    )


def _replace_rows(
    table: StoredTable,
    before: DataFrame,
    after: DataFrame,
    keys: list[str],
    **notes: int,
) -> None:
    """Replace the stored rows in ``before`` with those in ``after``. The non-null ``keys`` identify a stored row."""
    # Unchanged rows cancel out in the diff, so they do not trigger a partition rewrite.
    changes_df = checkpoint(diff_row_counts(before, after))
    added, removed = (
        changes_df.filter(F.col("change") == sign).drop("change") for sign in (1, -1)
    )
    changed = table.partitions_of(changes_df)
    removed_keys = (
        F.broadcast(removed.select(*keys))
        if sum(changed.values()) <= MAX_BROADCAST_KEYS
        else removed.select(*keys)
    )
    table.replace_partitions(
        table.read(changed).join(removed_keys, keys, "left_anti").unionByName(added),
        changed,
        **notes,
    )


def upsert_within(
    table: StoredTable,
    updates_df: DataFrame,
    keys: list[str],
    combine: Transform,
    batch: int,
    partition_filter: Column,
) -> None:
    """Upsert ``updates_df`` within the selected partitions, merging matching rows with ``combine``.

    Args:
        table: The target table.
        updates_df: Incoming rows with the table's schema, excluding the partition column.
        keys: The non-null columns that identify a stored row. Rows are matched on the first.
        combine: Reduces matching rows to those to store, and adds the partition column. Rows may change partition.
        batch: The batch ID.
        partition_filter: Selects the partitions that the updates can affect; all others are pruned.
    """
    if has_batch(table, batch):
        return
    if table.version is None:
        table.replace(widen_decimals(combine(updates_df)), batch=batch)
        return
    updates_df = checkpoint(combine(updates_df))
    before = checkpoint(
        table.read()
        .filter(partition_filter)
        .join(_select_join_keys(updates_df, keys[0]), keys[0], "left_semi")
    )
    after = widen_decimals(
        combine(updates_df.unionByName(before).drop(table.partition_by))
    )
    _replace_rows(table, before, after, keys, batch=batch)


class _PartitionIndex:
    """A key-to-partition index that replaces a full table scan with a read of two narrow columns.

    Each batch appends a folder of entries, and the latest entry per key takes precedence. The table's own commit
    references the matching index version, so entries from a failed batch are never read.
    """

    def __init__(self, table: StoredTable, key: str) -> None:
        self._key = key
        self._partition = table.partition_by
        self._stored = StoredTable(table.spark, f"{table.path}/index")
        self._folders = (
            self._stored.load_version(table.notes["index"]).folders
            if "index" in table.notes
            else []
        )
        if table.version is not None and not self._folders:
            self.record(table.read(), last_batch(table))

    def _latest(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(self._key).agg(
            F.max_by(self._partition, "batch").alias(self._partition),
            F.max("batch").alias("batch"),
        )

    def _entries(self) -> DataFrame:
        return self._stored.read_folders(self._folders, self._stored.version.schema)

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current partition of each key in ``keys_df`` that exists in the table."""
        return self._latest(self._entries().join(keys_df, self._key, "left_semi"))

    def record(self, df: DataFrame, batch: int) -> int:
        """Index each row's target partition, and return the index version for the table's commit to reference."""
        entries = df.select(
            self._key, self._partition, F.lit(batch).cast("bigint").alias("batch")
        )
        if len(self._folders) >= MAX_INDEX_FOLDERS:
            entries, self._folders = (
                self._latest(entries.unionByName(self._entries())),
                [],
            )
        self._folders = [
            *self._folders,
            *self._stored.stage(entries.sortWithinPartitions(self._key)),
        ]
        self._stored.commit(entries.schema, self._folders)
        return self._stored.version.number


def upsert(
    table: StoredTable, updates_df: DataFrame, key: str, combine: Transform, batch: int
) -> None:
    """Upsert like :func:`upsert_within`, for a table with one row per ``key`` that may be in any partition.

    An index stored with the table identifies the partitions that hold the incoming keys, and only those are read.
    """
    if has_batch(table, batch):
        return
    index = _PartitionIndex(table, key)
    updates_df = checkpoint(widen_decimals(combine(updates_df)))
    if table.version is None:
        table.replace(updates_df, batch=batch, index=index.record(updates_df, batch))
        return
    keys_df = _select_join_keys(updates_df, key)
    before = checkpoint(
        table.read(table.partitions_of(index.locate(keys_df))).join(
            keys_df, key, "left_semi"
        )
    )
    after = checkpoint(
        widen_decimals(combine(updates_df.unionByName(before).drop(table.partition_by)))
    )
    new_or_moved_df = after.join(before, [key, table.partition_by], "left_anti")
    _replace_rows(
        table,
        before,
        after,
        [key],
        batch=batch,
        index=index.record(new_or_moved_df, batch),
    )
