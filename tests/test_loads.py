"""Tests for load jobs: persisted output, reruns and recovery from interruptions."""

import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.rows import make_conversion, get_data_file_mtimes, make_payment, values
from touchmark import DateWindow
from touchmark.definitions import load_sql_definition
from touchmark.functions.traffic import USER_KEY
from touchmark.loads.extracts import (
    REENGAGEMENT_ORDER,
    append_revenue_extract,
    conversion_log_load,
    sort_rows,
    tenant_log_extracts,
)
from touchmark.loads.incremental import (
    DailyUsersTable,
    UserProfileTable,
    incremental_dau_refresh,
    user_profile_upsert,
)
from touchmark.operators import merges
from touchmark.sources.schemas import SCHEMAS
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import read_conversions


@pytest.fixture
def batch_of(spark, source_of):
    return lambda *rows: read_conversions(spark, source_of(list(rows)))


def get_partition_locations(table: StoredTable) -> dict[str, str]:
    return {location.rpartition("=")[2]: location for location in table.locations}


def test_overlapping_batches_are_deduplicated_and_partitioned_by_date(
    spark, source_of, tmp_path
):
    valid_row = make_conversion(log_id=1)
    next_day_row = make_conversion(log_id=2, at="2015-10-06")
    invalid_rows = [
        make_conversion(log_id=3, at=None, advertiser_id=None),
        make_conversion(log_id=4, kind=None),
    ]
    for batch in (
        [valid_row, valid_row, *invalid_rows],
        [valid_row, valid_row, *invalid_rows],
        [valid_row, next_day_row, make_conversion(log_id=5)],
    ):
        conversion_log_load(spark, source_of(batch), tmp_path)

    table = StoredTable(spark, tmp_path / "conversions")
    assert values(table.read(), "log_id") == [1, 2, 5]
    assert table.read().columns == [*SCHEMAS["log_conversions"].names, "log_date"]
    assert sorted(get_partition_locations(table)) == ["2015-10-05", "2015-10-06"]
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert values(quarantine_df, "log_id", "outcome") == [
        (3, "no_time"),
        (4, "no_type"),
    ]


def test_conversion_log_load_is_idempotent(spark, source_of, tmp_path):
    source = source_of([make_conversion(), make_conversion(at=None)])
    conversion_log_load(spark, source, tmp_path)
    mtimes_before = get_data_file_mtimes(tmp_path)
    version_before = StoredTable(spark, tmp_path / "conversions").version
    conversion_log_load(spark, source, tmp_path)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert StoredTable(spark, tmp_path / "conversions").version == version_before


def test_single_advertiser_rerun_overwrites_only_its_partition(
    spark, source_of, tmp_path
):
    tenant_log_extracts(
        spark,
        source_of([make_conversion(log_id=n, advertiser_id=n) for n in (1, 2, 3)]),
        output=tmp_path,
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "advertiser_id=1")
    assert [
        values(spark.read.parquet(f"{tmp_path}/advertiser_id={n}"), "log_id")
        for n in (1, 2, 3)
    ] == [[1], [2], [3]]

    updated_source = source_of(
        [make_conversion(log_id=10 * n, advertiser_id=n) for n in (1, 2)]
    )
    assert values(
        tenant_log_extracts(spark, updated_source, 2, tmp_path), "log_id"
    ) == [1, 3, 20]
    assert values(
        tenant_log_extracts(spark, updated_source, 3, tmp_path), "log_id"
    ) == [1, 20]
    assert sorted(pq.read_table(tmp_path)["log_id"].to_pylist()) == [1, 20]
    assert get_data_file_mtimes(tmp_path / "advertiser_id=1") == mtimes_before
    assert tenant_log_extracts(spark, source_of([]), output=tmp_path).isEmpty()


def test_rows_are_globally_sorted_in_file_name_order(
    spark, hostile, tmp_path, like_a_cluster
):
    sort_rows(spark, hostile, tmp_path)
    files = sorted(get_data_file_mtimes(tmp_path))
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    sort_keys = [
        [(row[name] is not None, row[name]) for name in REENGAGEMENT_ORDER]
        for row in rows
    ]
    assert len(files) > 1
    assert [row["row_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert sort_keys == sorted(sort_keys)


def test_appending_overlapping_windows_duplicates_rows(spark, source_of, tmp_path):
    source = source_of(
        [make_payment("u", day, f"2015-10-0{day}") for day in (1, 2, 3)]
        + [make_payment("u", 0, "2015-10-02")]
    )
    append_revenue_extract(
        spark, source, DateWindow("2015-10-01", "2015-10-02"), tmp_path
    )
    extract_df = append_revenue_extract(
        spark, source, DateWindow("2015-10-02", "2015-10-03"), tmp_path
    )
    assert values(extract_df, "revenues_usd") == [1, 2, 2, 3]


def test_late_batch_overwrites_only_affected_partitions_without_double_counting(
    spark, batch_of, tmp_path
):
    DailyUsersTable(spark, tmp_path).apply(
        batch_of(
            make_conversion("a", "2015-10-05"), make_conversion("a", "2015-10-06")
        ),
        1,
    )
    locations_before = get_partition_locations(DailyUsersTable(spark, tmp_path).totals)
    late_batch_df = batch_of(
        make_payment("a", 2, "2015-10-06"), make_conversion("b", "2015-10-06")
    )
    for _ in range(2):
        table = DailyUsersTable(spark, tmp_path)
        table.apply(late_batch_df, 2)
        assert values(
            table.read(), "date", "users", "payers", "revenues", "last_batch"
        ) == [
            (date(2015, 10, 5), 1, 0, 0, 1),
            (date(2015, 10, 6), 2, 1, 2, 2),
        ]
    locations_after = get_partition_locations(table.totals)
    assert [
        day for day in locations_after if locations_after[day] != locations_before[day]
    ] == ["2015-10-06"]


def test_interrupted_refresh_resumes_at_first_incomplete_batch(
    spark, source_of, tmp_path, monkeypatch
):
    source = source_of(
        [
            make_payment("a", 1, log_received=f"2015-{month}-20")
            for month in (10, 11, 12)
        ]
    )
    original_commit = StoredTable.commit

    def fail_between_table_commits(table, schema, folders, **metadata):
        if metadata.get("batch") == 2 and table.path.endswith("sightings"):
            raise InterruptedError
        original_commit(table, schema, folders, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "commit", fail_between_table_commits)
        incremental_dau_refresh(spark, source, output=tmp_path)
    with pytest.raises(ValueError, match="batch 2 was stopped halfway"):
        DailyUsersTable(spark, tmp_path).apply(read_conversions(spark, source), 3)
    assert values(
        incremental_dau_refresh(spark, source, output=tmp_path),
        "users",
        "payers",
        "revenues",
    ) == [(1, 1, 3)]
    assert [
        version.notes["batch"]
        for version in DailyUsersTable(spark, tmp_path).totals.history()
    ] == [1, 2, 3]


def test_profile_upsert_recovers_from_failed_commit_and_ignores_stale_attributes(
    spark, batch_of, tmp_path, monkeypatch
):
    first_batch_df = batch_of(
        make_payment("a", 1, "2015-10-20", device_type="new"),
        make_conversion("dormant", "2015-09-01"),
    )
    second_batch_df = batch_of(
        make_payment("a", 2, "2015-10-01", device_type="old"),
        make_conversion("b", "2015-11-05"),
    )
    UserProfileTable(spark, tmp_path).apply(first_batch_df, 1)
    locations_before = get_partition_locations(StoredTable(spark, tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "commit", lambda *_, **__: 1 / 0)
        UserProfileTable(spark, tmp_path).apply(second_batch_df, 2)
    assert values(UserProfileTable(spark, tmp_path).read(), USER_KEY, "revenues") == [
        ("a", 1),
        ("dormant", 0),
    ]

    for _ in range(2):
        UserProfileTable(spark, tmp_path).apply(second_batch_df, 2)
    assert values(
        UserProfileTable(spark, tmp_path).read(),
        USER_KEY,
        "first_seen",
        "revenues",
        "device_type",
    ) == [
        ("a", datetime(2015, 10, 1), 3, "new"),
        ("b", datetime(2015, 11, 5), 0, None),
        ("dormant", datetime(2015, 9, 1), 0, None),
    ]
    assert (
        get_partition_locations(StoredTable(spark, tmp_path))["2015-08-30"]
        == locations_before["2015-08-30"]
    )


@pytest.mark.parametrize("job", [incremental_dau_refresh, user_profile_upsert])
def test_incremental_load_matches_full_recomputation(spark, source_of, tmp_path, job):
    first_row = make_payment("a", 1, log_received="2015-11-10")
    same_timestamp_rows = [first_row, make_payment("b", 2, log_received="2015-11-10")]
    later_rows = [
        make_payment("a", 4, log_received="2015-11-11"),
        make_payment("c", 8, log_received="2015-12-02"),
    ]
    log_rows = []
    for new_rows in (
        [],
        [first_row],
        same_timestamp_rows,
        later_rows,
        [make_payment("c", 16, log_received="2015-12-03")],
        [],
    ):
        log_rows += new_rows
        source = source_of(log_rows)
        assert_matches_sql(
            job(spark, source, output=tmp_path),
            source,
            load_sql_definition(job.__name__),
        )


def test_profile_upsert_reads_only_partitions_containing_batch_users(
    spark, batch_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_INDEX_FOLDERS", 2)
    UserProfileTable(spark, tmp_path).apply(
        batch_of(*(make_conversion(f"u{n}", f"2015-0{n}-15") for n in range(1, 8))), 1
    )
    original_read_folders = StoredTable.read_folders
    scanned_weeks = set()

    def spy_read_folders(table, folders, schema):
        scanned_weeks.update(
            folder.rpartition("week=")[2] for folder in folders if "week=" in folder
        )
        return original_read_folders(table, folders, schema)

    monkeypatch.setattr(StoredTable, "read_folders", spy_read_folders)
    updates = [
        ("2015-10-05", "2015-03-08"),
        ("2015-10-12", "2015-10-04"),
        ("2015-10-19", "2015-10-11"),
    ]
    for batch_id, (event_time, stored_week) in enumerate(updates, start=2):
        scanned_weeks.clear()
        UserProfileTable(spark, tmp_path).apply(
            batch_of(make_conversion("u3", event_time)), batch_id
        )
        assert scanned_weeks == {stored_week}
    assert values(UserProfileTable(spark, tmp_path).read(), "actions") == [1] * 6 + [4]
