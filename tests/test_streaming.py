"""Tests that streaming results match batch results regardless of row order, micro-batch boundaries or failures."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.hostile import generate_adversarial_tables
from tests.rows import (
    make_conversion,
    get_data_file_mtimes,
    make_attribution_link,
    make_payment,
    make_touch,
    values,
    write_table,
)
from touchmark.definitions import load_sql_definition
from touchmark.sources.files import HadoopDirectory
from touchmark.sources.store import StoredTable
from touchmark.streaming.ingest import AssistedInstalls, ConversionIngest
from touchmark.streaming.totals import (
    HourlyCampaignTotals,
    ClickFloodAlerts,
    CohortValue,
    DailyRevenue,
)
from touchmark.streaming.users import FirstPurchases, UserSessions

# Stream class -> (reference SQL definition, last table committed in each micro-batch).
STREAMS = {
    ConversionIngest: ("stream_conversion_ingest", "side"),
    AssistedInstalls: ("stream_assisted_installs", "matches"),
    DailyRevenue: ("stream_dau_revenue", "sightings"),
    CohortValue: ("stream_cohort_value", "sightings"),
    HourlyCampaignTotals: ("stream_campaign_hours", "totals"),
    ClickFloodAlerts: ("stream_click_floods", "alerts"),
    UserSessions: ("stream_user_sessions", "sessions"),
    FirstPurchases: ("stream_first_purchases", "purchases"),
}


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a new file for each given log table and returns the landing directory."""

    def write_landing_files(**logs: list[dict]) -> str:
        for log, rows in logs.items():
            folder = tmp_path / "landing" / f"{log}.parquet"
            write_table(folder / f"{len(list(folder.glob('*')))}.parquet", log, rows)
        return str(tmp_path / "landing")

    return write_landing_files


@pytest.mark.parametrize("kind", STREAMS)
def test_stream_matches_batch_despite_out_of_order_rows_and_crashes(
    spark, hostile, land, tmp_path, monkeypatch, kind
):
    definition_name, last_table = STREAMS[kind]
    tables = generate_adversarial_tables()
    original_commit = StoredTable.commit

    def create_stream():
        return kind(
            spark, *([hostile] if kind is DailyRevenue else []), output=tmp_path / "out"
        )

    def crash_before_last_commit(table, *args, **kwargs):
        if table.path.endswith(last_table):
            raise InterruptedError("pulled the plug")
        original_commit(table, *args, **kwargs)

    def crash_after_last_commit(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path.endswith(last_table):
            raise InterruptedError("pulled the plug")

    create_stream().catch_up(land(**{log: tables[log][0::2] for log in kind.logs}))
    landing_dir = land(**{log: tables[log][1::2] for log in kind.logs})
    for failing_commit in (crash_before_last_commit, crash_after_last_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="pulled the plug"
        ):
            patch.setattr(StoredTable, "commit", failing_commit)
            create_stream().catch_up(landing_dir)
    create_stream().catch_up(landing_dir)
    assert (
        assert_matches_sql(
            create_stream().read(), hostile, load_sql_definition(definition_name)
        )
        > 0
    )


def test_late_event_merges_sessions_across_week_boundary(spark, land):
    stream = UserSessions(spark)
    landing_dir = land(
        log_conversions=[
            make_conversion(at="2015-10-11 23:30"),
            make_conversion(at="2015-10-12 00:30"),
        ]
    )
    query = stream.start(landing_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(stream.read(), "actions") == [1, 1]
        land(log_conversions=[make_conversion(at="2015-10-12 00:00")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(stream.read(), "session_start", "session_end", "actions") == [
        (datetime(2015, 10, 11, 23, 30), datetime(2015, 10, 12, 0, 30), 3)
    ]


def test_first_purchase_is_updated_only_by_earlier_payment(spark, land):
    stream = FirstPurchases(spark)
    stream.catch_up(land(log_conversions=[make_payment("u", 2, "2015-10-20")]))
    original_locations = stream.stored("purchases").locations
    stream.catch_up(land(log_conversions=[make_payment("u", 3, "2015-10-21")]))
    assert stream.stored("purchases").locations == original_locations
    stream.catch_up(land(log_conversions=[make_payment("u", 1, "2015-10-01")]))
    assert values(stream.read(), "revenues_usd") == [1]


def test_stream_join_matches_in_either_arrival_order_across_week_boundary(spark, land):
    early_install, late_install = (
        make_conversion(at="2015-10-11 23:00", kind="install", log_id=n) for n in (1, 2)
    )
    one_day_later = {"conversion_created": "2015-10-12 23:00"}
    out_of_window_link = make_attribution_link(
        early_install, 8, conversion_created="2015-10-12 23:00:00.000001"
    )
    stream = AssistedInstalls(spark)
    stream.catch_up(
        land(
            log_conversions=[early_install],
            log_attributions=[make_attribution_link(late_install, 4, **one_day_later)],
        )
    )
    assert stream.read().isEmpty()
    stream.catch_up(land(log_conversions=[late_install]))
    stream.catch_up(
        land(
            log_attributions=[
                make_attribution_link(early_install, 7, **one_day_later),
                out_of_window_link,
            ]
        )
    )
    assert values(stream.read(), "conversion_id", "publisher_id", "is_assist") == [
        (1, 7, True),
        (2, 4, False),
    ]


def test_alert_fires_at_threshold_and_accumulates_later_clicks(spark, land):
    for clicks in (2, 1, 4):
        landing_dir = land(
            log_attributables=[make_touch("2015-10-05 12:04:59", clicks=clicks)]
        )
    stream = ClickFloodAlerts(spark, threshold=3)
    stream.catch_up(landing_dir, max_files=1)
    assert len(stream.stored("windows", "date").history()) == 3
    assert values(stream.read(), "window_start", "clicks") == [
        (datetime(2015, 10, 5, 11, 55), 7),
        (datetime(2015, 10, 5, 12, 0), 7),
    ]


def test_accepts_live_files_after_replay_but_rejects_second_replay(
    spark, source_of, tmp_path
):
    source = source_of([make_payment("u", 1)])
    stream = HourlyCampaignTotals(spark, tmp_path)
    stream.replay(source, cutoffs=[])
    write_table(
        tmp_path / "landing/log_conversions.parquet/live.parquet",
        "log_conversions",
        [make_payment("u", 2)],
    )
    stream.catch_up(f"{tmp_path}/landing")
    assert values(stream.read(), "revenues") == [3]
    with pytest.raises(FileExistsError):
        stream.replay(source)


def test_stream_resumes_after_compaction(spark, land):
    stream = CohortValue(spark)
    for user in "ab":
        stream.catch_up(land(log_conversions=[make_payment(user, 1)]))
    for table in stream.stored_tables():
        table.compact()
    assert [len(table.locations) for table in stream.stored_tables()] == [1, 1]
    stream.catch_up(land(log_conversions=[make_payment("a", 1)]))
    assert values(stream.read(), "users", "revenues") == [(2, 3)]


def test_stream_fails_when_existing_tables_have_no_checkpoint(spark, land):
    stream = HourlyCampaignTotals(spark)
    stream.stored("totals").commit(spark.range(0).schema, [], batch=7)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        stream.catch_up(land(log_conversions=[], log_attributables=[]))


def test_ingest_keeps_one_directory_per_date_partition_across_batches(spark, land):
    for batch_id in range(20):
        rows = [
            make_conversion(at=f"2015-10-0{day}", log_id=10 * batch_id + day)
            for day in (1, 2)
        ]
        landing_dir = land(
            log_conversions=[*rows, make_conversion(at="2015-10-01", log_id=1)]
        )
    stream = ConversionIngest(spark)
    stream.catch_up(landing_dir, max_files=1)
    main_table = stream.stored("main", "log_date")
    assert (
        len({path.rpartition("/")[0] for path in get_data_file_mtimes(main_table.path)})
        == len(main_table.locations)
        == 2
    )
    assert main_table.superseded_folders() == [] and main_table.read().count() == 40
    assert (
        len(HadoopDirectory(spark, main_table.path).names()) == 1
        and not HadoopDirectory(spark, f"{stream.output}/side").names()
    )
    main_table.compact()
    assert [
        len(get_data_file_mtimes(location)) for location in main_table.locations
    ] == [1, 1] and stream.read().count() == 40
