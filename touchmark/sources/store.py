"""Versioned table storage with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failed job leaves readers
with a partial table. Here every change is written to a new directory, then committed with a small manifest that
lists the table's directories::

    <table>/_versions/0000000002.json
    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet

Data is never deleted: active readers keep their files, and :meth:`StoredTable.superseded_folders` lists what a
retention policy may expire. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchmark.sources.files import HadoopDirectory
from touchmark.sources.schemas import check_schema

logger = logging.getLogger(__name__)

# Write directories are named like partitions, so Spark's partition discovery works across multiple writes.
_WRITE_PREFIX = "write=w"

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitioned writes disable the _SUCCESS marker, so a write directory with no data files is empty and gets removed.
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Matches the job UUID shared by all file names from the same write.
_JOB_ID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# Batches with an estimated size up to this threshold are written with a fixed number of tasks.
_SMALL_BATCH_BYTES = 16 << 20
_SMALL_BATCH_TASKS = 16


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options used for both reading and writing."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. ``notes`` holds the writer's commit metadata."""

    number: int
    schema: StructType
    partition_by: str | None
    sort_by: Sequence[str]
    folders: Sequence[str]
    notes: Mapping[str, Any]


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition so that a small partition is written as one file and a large one is split across tasks.

    The rebalance hint does both, but would coalesce a small batch into one task that writes its files sequentially.
    """
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _SMALL_BATCH_BYTES
    ):
        return df.repartition(_SMALL_BATCH_TASKS, partition_by)
    return df.hint("rebalance", partition_by)


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by a date or integer column.

    Each partition's files are sorted by ``sort_by``, so Parquet can skip most pages when filtering on those
    columns. Both settings are persisted with the table and can be omitted when reopening it.

    Attributes:
        version: The version loaded on open or last committed through this instance; None for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self._format = file_format
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path
        latest_version = self._count_versions()
        self.version = self.load_version(latest_version) if latest_version else None
        self.partition_by = self.version.partition_by if self.version else partition_by
        self._sort_by = list(sort_by or (self.version.sort_by if self.version else ()))
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {self.partition_by}, not by {partition_by}"
            )

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata of the last commit; empty for a new table."""
        return self.version.notes if self.version else {}

    @property
    def locations(self) -> list[str]:
        """The full paths of the table's data directories."""
        return [f"{self.path}/{folder}" for folder in self._folders]

    @property
    def _folders(self) -> list[str]:
        return list(self.version.folders) if self.version else []

    def load_version(self, version_number: int) -> TableVersion:
        """Load a committed version. Version numbers start at 1."""
        manifest = json.loads(
            self._folder.read_text(_version_file_path(version_number))
        )
        return TableVersion(
            version_number, StructType.fromJson(manifest.pop("schema")), **manifest
        )

    def history(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return [
            self.load_version(version_number)
            for version_number in range(1, self._count_versions() + 1)
        ]

    def superseded_folders(self) -> list[str]:
        """Return the full paths of replaced and orphaned data, safe to expire once no job reads or writes them."""
        write_dirs = (
            name for name in self._folder.names() if name.startswith(_WRITE_PREFIX)
        )
        all_folders = [
            folder for write_dir in write_dirs for folder in self._folders_in(write_dir)
        ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self._folders))
        ]

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition. Only the counts are collected to the driver."""
        partition_name = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return dict(
            df.groupBy(self.partition_by)
            .count()
            .select(partition_name, "count")
            .collect()
        )

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        partition_col = F.col(self.partition_by)
        in_partitions = partition_col.isin(
            [name for name in partitions if name != NULL_PARTITION]
        )
        return (
            in_partitions | partition_col.isNull()
            if NULL_PARTITION in partitions
            else in_partitions
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows. If ``partitions`` is given, all others are pruned before file listing."""
        if self.version is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        folders = [
            f
            for f in self._folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self.read_folders(folders, self.version.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given table directories, whether committed or only staged."""
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = (
            self.spark.read.format(self._format.name)
            .options(**self._format.options)
            .schema(schema)
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        if self.partition_by is None:
            return reader.load(paths)
        return reader.option("basePath", self.path).load(paths).select(*schema.names)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` without making it visible to readers, and return the new directories for :meth:`commit`."""
        write_dir = _WRITE_PREFIX + uuid.uuid4().hex
        partition_cols = [] if self.partition_by is None else [self.partition_by]
        if partition_cols:
            df = repartition_for_write(df, self.partition_by).sortWithinPartitions(
                *partition_cols, *self._sort_by
            )
        options = {**self._format.options, _SUCCESS_MARKER: not partition_cols}
        df.write.save(
            f"{self.path}/{write_dir}",
            self._format.name,
            partitionBy=partition_cols,
            **options,
        )
        self._folder.remove_if_empty(write_dir)
        return self._folders_in(write_dir)

    def commit(self, schema: StructType, folders: Sequence[str], **notes: Any) -> None:
        """Commit ``folders`` as the next table version. Raises FileExistsError if another writer committed first."""
        next_version = self.version.number + 1 if self.version else 1
        manifest = {
            "partition_by": self.partition_by,
            "sort_by": self._sort_by,
            "folders": list(folders),
            "notes": notes,
        }
        self._folder.create_text(
            _version_file_path(next_version),
            json.dumps({"schema": schema.jsonValue(), **manifest}),
        )
        self.version = TableVersion(next_version, schema, **manifest)
        logger.info(
            "committed version %d of %s with %s", next_version, self.path, notes
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table, including its schema."""
        self.commit(df.schema, self.stage(df), **notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows without rewriting existing data. Raises SchemaMismatch if they do not match the table schema."""
        df = self._fit(df)
        staged_folders = self.stage(df)
        if staged_folders or notes or self.version is None:
            self.commit(df.schema, self._folders + staged_folders, **notes)

    def extend(self, df: DataFrame) -> None:
        """Append rows to a partitioned table, moving the new files into the existing partition directories.

        This keeps one directory per partition across batches, but is not atomic: files become visible one by one,
        including in earlier versions. When retrying after a failure, the caller must exclude rows already stored.
        """
        df = self._fit(df)
        folder_by_partition = {
            _parse_partition_value(folder): folder for folder in self._folders
        }
        staged_folders = self.stage(df)
        if staged_folders or self.version is None:
            new_folders = [
                f
                for f in staged_folders
                if _parse_partition_value(f) not in folder_by_partition
            ]
            self.commit(df.schema, self._folders + new_folders, **self.notes)
        for folder in staged_folders:
            if target_folder := folder_by_partition.get(_parse_partition_value(folder)):
                for name in self._folder.names(folder):
                    self._folder.move(f"{folder}/{name}", f"{target_folder}/{name}")
                self._folder.remove_if_empty(folder)
        if staged_folders:
            self._folder.remove_if_empty(staged_folders[0].partition("/")[0])

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any others listed in ``partitions``."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions")
        df = self._fit(df)
        staged_folders = self.stage(df)
        replaced_partitions = {
            *partitions,
            *map(_parse_partition_value, staged_folders),
        }
        unchanged_folders = [
            f
            for f in self._folders
            if _parse_partition_value(f) not in replaced_partitions
        ]
        self.commit(df.schema, unchanged_folders + staged_folders, **notes)

    def compact(self) -> None:
        """Compact the small files left by repeated appends. Partitions from a single write are skipped."""
        if self.partition_by is None:
            self.replace(self.read(), **self.notes)
            return
        writes = {
            (_parse_partition_value(f), _JOB_ID.search(name)[0])
            for f in self._folders
            for name in self._folder.names(f)
        }
        fragmented = [
            name
            for name, count in Counter(partition for partition, _ in writes).items()
            if count > 1
        ]
        self.replace_partitions(self.read(fragmented), **self.notes)

    def _fit(self, df: DataFrame) -> DataFrame:
        if self.version is None:
            return df
        check_schema(df.schema, self.version.schema, self.path)
        return (
            df
            if df.columns == self.version.schema.names
            else df.select(*self.version.schema.names)
        )

    def _folders_in(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{partition}" for partition in self._folder.names(write_dir)
        ]

    def _count_versions(self) -> int:
        """Count versions by exponential search, to avoid listing a long history. Relies on contiguous numbering."""

        def is_missing(version_number: int) -> bool:
            return not self._folder.exists(_version_file_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def write_extract(df: DataFrame, path: str) -> StoredTable:
    """Overwrite the typed extract at ``path`` with ``df``."""
    extract = StoredTable(df.sparkSession, path)
    extract.replace(df)
    return extract


def append_extract(df: DataFrame, path: str) -> StoredTable:
    """Append ``df`` to the typed extract at ``path``, creating it if needed. A schema mismatch fails before writing."""
    extract = StoredTable(df.sparkSession, path)
    extract.append(df)
    return extract
