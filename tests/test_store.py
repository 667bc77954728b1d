"""Tests for versioned tables, catalog publishing and input sources."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import make_conversion, get_data_file_mtimes, values
from touchmark import plans
from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.sources.catalog import publish_table
from touchmark.sources.schemas import SchemaMismatch
from touchmark.sources.store import StoredTable, append_extract, write_extract
from touchmark.sources.tables import catalog_tables, read_conversions, scan_table

MONDAY = date(2015, 10, 5)
TUESDAY = date(2015, 10, 6)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, n bigint")


def test_append_preserves_existing_files_and_matches_columns_by_name(days, tmp_path):
    append_extract(days((MONDAY, 1)), tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    extract = append_extract(days((MONDAY, 1), (None, 2)).select("n", "day"), tmp_path)
    assert values(extract.read(), "*") == [None, MONDAY, MONDAY]
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("n"), "n is missing"),
        (lambda df: df.withColumn("n", F.lit("1")), "n is string, not bigint"),
        (lambda df: df.withColumn("more", F.lit(1)), "more is not expected"),
    ],
)
def test_append_rejects_schema_mismatch_before_writing(
    days, tmp_path, change, complaint
):
    append_extract(days((MONDAY, 1)), tmp_path)
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatch, match=complaint):
        append_extract(change(days((MONDAY, 2))), tmp_path)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, days, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by="day")
    table.replace(days((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    [tuesday_location] = [
        location for location in table.locations if str(TUESDAY) in location
    ]
    table.replace_partitions(days((None, 4)), [str(MONDAY)])

    reopened = StoredTable(spark, tmp_path)
    assert values(reopened.read(), "day", "n") == [(None, 4), (TUESDAY, 2)]
    assert values(reopened.read(reopened.partitions_of(days((None, 0)))), "n") == [4]
    assert tuesday_location in reopened.locations


def test_rejects_partition_column_change(spark, days, tmp_path):
    StoredTable(spark, tmp_path, partition_by="day").replace(days((MONDAY, 1)))
    with pytest.raises(ValueError, match="partitioned by day"):
        StoredTable(spark, tmp_path, partition_by="n")


def test_uncommitted_write_is_invisible_and_listed_for_cleanup(spark, days, tmp_path):
    table = write_extract(days((MONDAY, 1)), tmp_path)
    [staged_folder] = table.stage(days((MONDAY, 2)))
    assert values(StoredTable(spark, tmp_path).read(), "n") == [1]
    assert table.superseded_folders() == [f"{table.path}/{staged_folder}"]


def test_overwrite_does_not_delete_existing_files(days, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    original_locations = write_extract(days((MONDAY, 1)), tmp_path).locations
    paths_before = set(tmp_path.rglob("*"))
    table = write_extract(days((MONDAY, 2)), tmp_path)
    assert paths_before < set(tmp_path.rglob("*"))
    assert table.superseded_folders() == original_locations


def test_rejects_conflicting_commit_from_stale_writer(spark, days, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append(days((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(days((MONDAY, 2)))
    assert values(StoredTable(spark, tmp_path).read(), "n") == [1]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_publish_exposes_committed_appends_without_rewriting_files(
    spark, days, tmp_path, partition_by
):
    table = StoredTable(spark, tmp_path / "it's here", partition_by)
    expected_rows = []
    for batch in ([], [(MONDAY, 1)], [(MONDAY, 2), (None, 3)]):
        table.stage(days((MONDAY, 99)))
        table.append(days(*batch), batch=len(batch))
        assert (
            not expected_rows
            or values(spark.table("appended"), "n", "day") == expected_rows
        )
        mtimes_before = get_data_file_mtimes(tmp_path)
        expected_rows += [(n, day) for day, n in batch]
        assert values(publish_table(table, "appended"), "n", "day") == expected_rows
        assert (
            spark.table("appended").dtypes == days().dtypes
            and get_data_file_mtimes(tmp_path) == mtimes_before
        )
    table.compact()
    assert values(publish_table(table, "appended"), "n") == [1, 2, 3]
    assert table.notes == {"batch": 2}


def test_compaction_rewrites_only_partitions_with_multiple_writes(
    spark, days, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by="day")
    table.append(days((MONDAY, 1), (TUESDAY, 2)))
    monday_location = table.locations[0]
    table.append(days((TUESDAY, 3)))
    table.compact()
    assert len(table.locations) == 2 and monday_location in table.locations
    assert values(table.read(), "n") == [1, 2, 3]


def test_loads_latest_version_after_each_commit(spark, days, tmp_path):
    schema = days().schema
    for batch_id in range(1, 19):
        StoredTable(spark, tmp_path).commit(schema, [], batch=batch_id)
        assert StoredTable(spark, tmp_path).notes == {"batch": batch_id}


def test_publish_never_replaces_managed_table_or_unrelated_view(spark, days, tmp_path):
    days((MONDAY, 1)).write.saveAsTable("precious")
    extract = write_extract(days((MONDAY, 2)), tmp_path)
    spark.sql("CREATE VIEW precious_view AS SELECT 1 AS n")
    for name in ("precious", "precious_view"):
        with pytest.raises(ValueError, match="not a published extract"):
            publish_table(extract, name)
    with pytest.raises(ValueError, match="not a valid catalog name"):
        publish_table(extract, "two words")
    assert values(spark.table("precious"), "n") == [1]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_scan_detects_schema_drift(spark, source_of, tmp_path):
    drifted_df = (
        read_conversions(spark, source_of([make_conversion()]))
        .drop("costs")
        .withColumn("opens", F.lit("1"))
    )
    drifted_df.write.parquet(f"{tmp_path}/log_conversions.parquet")
    with pytest.raises(
        SchemaMismatch, match="opens is string, not bigint; costs is missing"
    ):
        scan_table(spark, str(tmp_path))


def test_reads_logs_and_dimensions_from_separate_catalog_namespaces(spark, source_of):
    folder = source_of(
        [make_conversion()], sites=[{"id": 10, "advertiser_id": 1, "name": "App"}]
    )
    for namespace, table in [
        ("logs", "log_conversions"),
        ("names", "sites"),
        ("names", "publishers"),
    ]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        spark.catalog.createTable(f"{namespace}.{table}", f"{folder}/{table}.parquet")
    assert values(
        plans.dau_revenue(
            catalog_tables(spark, "logs", "names"), DEFAULT_REPORT_PARAMS
        ),
        "site_name",
    ) == ["App"]
