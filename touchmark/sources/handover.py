"""Export files to a fixed path, for downstream consumers that use a plain file reader.

Each run writes to a staging directory and then swaps it in, so the target never holds mixed or partial output::

    <output>/<subdir>/part-*                   the latest run
    <output>/_replaced/<run>/<subdir>/part-*   the files that run replaced

Replaced files are kept until your retention policy expires them. Files not written by Spark remain in the target.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame

from touchmark.sources.files import HadoopDirectory
from touchmark.sources.store import FileFormat, repartition_for_write

# Matches Spark output files and their checksums.
_SPARK_FILE_PATTERN = re.compile(r"\.?(part-\d+-[0-9a-f-]{36}.*|_SUCCESS(\.crc)?)")


def _swap_directory(output_dir: HadoopDirectory, run_id: str, subdir: str) -> None:
    staging_dir = f"_staged/{run_id}/{subdir}"
    backup_dir = f"_replaced/{run_id}/{subdir}"
    if output_dir.exists(subdir):
        output_dir.move(subdir, backup_dir)
    if output_dir.exists(staging_dir):
        output_dir.move(staging_dir, subdir)
    for name in output_dir.names(backup_dir, hidden=True):
        if not _SPARK_FILE_PATTERN.fullmatch(name):
            output_dir.move(f"{backup_dir}/{name}", f"{subdir}/{name}")


def export_rows(
    df: DataFrame, output: str, subdir: str, file_format: FileFormat
) -> str:
    """Replace the data in ``output/subdir`` with ``df``, even if it is empty, and return the directory's full path."""
    output_dir = HadoopDirectory(df.sparkSession, output)
    run_id = uuid.uuid4().hex
    df.write.save(
        f"{output_dir.path}/_staged/{run_id}/{subdir}",
        file_format.name,
        **file_format.options,
    )
    _swap_directory(output_dir, run_id, subdir)
    return f"{output_dir.path}/{subdir}"


def export_partitioned(
    df: DataFrame,
    output: str,
    column: str,
    file_format: FileFormat,
    values: Collection[int] | None = None,
) -> list[str]:
    """Export each partition to ``output/<column>=<value>``, and return all partition paths that exist afterwards.

    Partitions with no rows in ``df`` are removed. If ``values`` is given, all other partitions are left unchanged.
    """
    output_dir = HadoopDirectory(df.sparkSession, output)
    run_id = uuid.uuid4().hex

    def list_partitions(parent_dir: str = "") -> list[str]:
        return [
            name
            for name in output_dir.names(parent_dir)
            if name.startswith(f"{column}=")
        ]

    writer = repartition_for_write(df, column).write.partitionBy(column)
    writer.save(
        f"{output_dir.path}/_staged/{run_id}", file_format.name, **file_format.options
    )
    for subdir in (
        {*list_partitions(), *list_partitions(f"_staged/{run_id}")}
        if values is None
        else {f"{column}={value}" for value in values}
    ):
        _swap_directory(output_dir, run_id, subdir)
    return [f"{output_dir.path}/{subdir}" for subdir in list_partitions()]
