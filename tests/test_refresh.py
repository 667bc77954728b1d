"""Tests for report publishing, build reuse and failure recovery."""

import csv
import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.rows import make_conversion, get_data_file_mtimes, make_payment, values
from touchmark import DateWindow, ReportParams, plans
from touchmark.__main__ import main
from touchmark.plans.custom import ReportRegistry
from touchmark.plans.report import sql_report
from touchmark.refresh.csv_handover import export_module
from touchmark.refresh.refresher import ReportRefresher
from touchmark.refresh.requests import refresh_request_queue
from touchmark.refresh.runs import refresh_module, refresh_reports, restate_report
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import open_tables

OCTOBER_PARAMS = ReportParams(DateWindow("2015-10-01", "2015-10-31"))
NOVEMBER_PARAMS = ReportParams(DateWindow("2015-11-01", "2015-11-30"))
REPORT = plans.mau_revenue_daily


@pytest.fixture
def source(source_of):
    return source_of(
        [
            make_conversion(at="2015-10-05"),
            make_conversion(at="2015-11-05"),
            make_conversion(at="2015-11-06"),
        ]
    )


def make_failing_report(report):
    """Return a copy of the report that raises an error at write time."""

    def plan(tables, params):
        failing_col = F.when(
            F.col("advertiser_id") > 0, F.raise_error("disk on fire")
        ).otherwise(0)
        return report.plan(tables, params).withColumn("advertiser_id", failing_col)

    return replace(report, plan=plan)


def test_unchanged_window_skips_rebuild_unless_forced(spark, source, tmp_path):
    refresher = ReportRefresher(spark, source, tmp_path)
    assert refresher.refresh(REPORT, OCTOBER_PARAMS).action == "built"
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        ReportRefresher(spark, source, tmp_path).refresh(REPORT, OCTOBER_PARAMS).action
        == "reused"
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert refresher.refresh(REPORT, OCTOBER_PARAMS, force=True).action == "built"
    assert get_data_file_mtimes(tmp_path) != mtimes_before


def test_new_window_replaces_table_and_records_build_history(spark, source, tmp_path):
    refresher = ReportRefresher(spark, source, tmp_path / "it's a folder")
    refresher.refresh(REPORT, OCTOBER_PARAMS)
    snapshot_df = spark.table(REPORT.name)
    refresher.refresh(REPORT, NOVEMBER_PARAMS)
    assert values(spark.table(REPORT.name), "date") == [
        date(2015, 11, 5),
        date(2015, 11, 6),
    ]
    assert values(snapshot_df, "date") == [date(2015, 10, 5)]
    assert [(build.params, build.row_count) for build in refresher.builds(REPORT)] == [
        (OCTOBER_PARAMS, 1),
        (NOVEMBER_PARAMS, 2),
    ]


def test_rebuilds_only_when_effective_params_or_schema_change(spark, source, tmp_path):
    refresher = ReportRefresher(spark, source, tmp_path)
    report = plans.cohort_revenue_events
    steps = [
        (report, OCTOBER_PARAMS, "built"),
        (report, replace(OCTOBER_PARAMS, horizon_days=report.horizon_days), "reused"),
        (report, replace(OCTOBER_PARAMS, horizon_days=5), "built"),
        (report, replace(OCTOBER_PARAMS, horizon_days=5, advertiser_id=1), "built"),
        (
            replace(report, columns="date date"),
            replace(OCTOBER_PARAMS, horizon_days=5, advertiser_id=1),
            "built",
        ),
    ]
    assert [
        refresher.refresh(report, params).action for report, params, _ in steps
    ] == [step[2] for step in steps]
    assert spark.table(report.name).columns == ["date"]


@pytest.mark.parametrize("concurrency", [1, 3])
def test_failed_refresh_preserves_previous_table_and_retry_completes(
    spark, source, tmp_path, concurrency
):
    reports = [plans.mau_revenue, REPORT]
    ReportRefresher(spark, source, tmp_path).refresh_many(reports, OCTOBER_PARAMS)
    with pytest.raises(Exception, match="disk on fire"):
        ReportRefresher(spark, source, tmp_path).refresh_many(
            [reports[0], make_failing_report(REPORT)],
            NOVEMBER_PARAMS,
            False,
            concurrency,
        )
    assert values(spark.table("mau_revenue"), "date") == [date(2015, 11, 1)]
    assert values(spark.table(REPORT.name), "date") == [date(2015, 10, 5)]

    retry_results = ReportRefresher(spark, source, tmp_path).refresh_many(
        reports, NOVEMBER_PARAMS
    )
    assert [(result.action, result.row_count) for result in retry_results] == [
        ("reused", 1),
        ("built", 2),
    ]


def test_reuse_repairs_uncommitted_or_missing_catalog_entry(
    spark, source, tmp_path, monkeypatch
):
    refresher = ReportRefresher(spark, source, tmp_path)
    refresher.refresh(REPORT, OCTOBER_PARAMS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "commit", lambda *_, **__: 1 / 0)
        refresher.refresh(REPORT, NOVEMBER_PARAMS)
    for _ in range(2):
        assert refresher.refresh(REPORT, OCTOBER_PARAMS).action == "reused"
        assert values(spark.table(REPORT.name), "date") == [date(2015, 10, 5)]
        spark.sql(f"DROP TABLE {REPORT.name}")


def test_incremental_refresh_recomputes_only_new_and_lookback_days(
    spark, source_of, tmp_path
):
    def refresh(amount, first_day, last_day, advertiser_id=None, force=False):
        source = source_of(
            [make_payment("u", amount, f"2015-10-0{day}") for day in range(1, 9)]
        )
        params = ReportParams(
            DateWindow(f"2015-10-{first_day}", f"2015-10-{last_day}"), advertiser_id
        )
        ReportRefresher(spark, source, tmp_path, reach_back_days=2).refresh(
            REPORT, params, force
        )
        return {
            day.day: revenues
            for day, revenues in values(spark.table(REPORT.name), "date", "revenues")
        }

    assert refresh(10, 2, 6) == {2: 10, 3: 10, 4: 10, 5: 10, 6: 10}
    assert refresh(20, 3, 7) == {3: 10, 4: 10, 5: 20, 6: 20, 7: 20}
    assert refresh(30, 1, 4) == {1: 30, 2: 30, 3: 10, 4: 10}
    assert refresh(40, 1, 3, force=True) == {1: 40, 2: 40, 3: 40}
    assert refresh(50, 1, 2, advertiser_id=1) == {1: 50, 2: 50}


def test_incremental_refresh_does_not_treat_future_days_as_final(
    spark, source_of, tmp_path
):
    for rows, end in [
        ([], "9999-12-31"),
        ([make_conversion(at=date.today().isoformat())], "9999-12-30"),
    ]:
        refresher = ReportRefresher(spark, source_of(rows), tmp_path, reach_back_days=1)
        assert refresher.refresh(
            REPORT, ReportParams(DateWindow("2015-10-01", end))
        ).row_count == len(rows)


@pytest.mark.parametrize(
    "name", [name for name, report in plans.REPORTS.items() if report.day_column]
)
def test_incremental_refresh_matches_full_build(spark, hostile, name):
    refresher = ReportRefresher(spark, hostile, reach_back_days=1)
    report = plans.REPORTS[name]
    refresher.refresh(report, ReportParams(DateWindow("2015-10-02", "2015-10-19")))
    refresher.refresh(report, OCTOBER_PARAMS)
    assert_same_table(
        refresher.published(report).toArrow(),
        report(open_tables(spark, hostile), OCTOBER_PARAMS).toArrow(),
    )


def test_restatement_returns_changes_since_published_build(spark, source_of, tmp_path):
    rows = [make_payment("u", 1, "2015-10-05"), make_payment("u", 2, "2015-10-06")]
    ReportRefresher(spark, source_of(rows), tmp_path).refresh(REPORT, OCTOBER_PARAMS)
    changes_df = restate_report(
        spark,
        source_of([*rows, make_payment("u", 3, "2015-10-06")]),
        REPORT.name,
        OCTOBER_PARAMS,
        tmp_path,
    )
    assert values(changes_df, "change", "revenues") == [(-1, 2), (1, 5)]


def test_refreshes_parameterized_sql_report(spark, source):
    statement = """
        SELECT count(*) AS opens FROM {log_conversions}
        WHERE date(log_created) BETWEEN :start AND :end AND (:advertiser_id IS NULL OR advertiser_id = :advertiser_id)
    """
    reports = [sql_report("open_counts", statement, "opens bigint")]
    for params, expected_opens in [
        (NOVEMBER_PARAMS, 2),
        (replace(NOVEMBER_PARAMS, advertiser_id=2), 0),
    ]:
        ReportRefresher(spark, source).refresh_many(reports, params)
        assert values(spark.table("open_counts"), "opens") == [expected_opens]


def test_publishes_empty_report(spark, source_of):
    assert values(
        refresh_reports(spark, source_of([]), ["dau_revenue"]), "report", "row_count"
    ) == [("dau_revenue", 0)]
    assert spark.table("dau_revenue").schema == plans.dau_revenue.schema


def test_publishes_to_tenant_namespace(spark, source):
    spark.sql("CREATE DATABASE IF NOT EXISTS tenant_1")
    ReportRefresher(spark, source, namespace="tenant_1").refresh(
        REPORT, replace(NOVEMBER_PARAMS, advertiser_id=1)
    )
    assert spark.table(f"tenant_1.{REPORT.name}").count() == 2


@pytest.mark.parametrize(
    "arguments",
    [("ua", "2015-10-01"), ("UA", "2015-10-32"), ("UA", "2015-10-02", "2015-10-01")],
    ids=str,
)
def test_invalid_module_arguments_fail_before_writing(
    spark, source, tmp_path, arguments
):
    with pytest.raises(ValueError):
        refresh_module(spark, source, *arguments, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_unknown_report_fails_before_writing(spark, source, tmp_path):
    with pytest.raises(ValueError, match="unknown report 'dau'"):
        refresh_reports(spark, source, ["dau_revenue", "dau"], output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_cli_builds_then_reuses_report(spark, source, tmp_path, capsys):
    cli_args = [
        "--source",
        source,
        "--output",
        str(tmp_path),
        "--start",
        "2015-11-01",
        "--end",
        "2015-11-30",
    ]
    main([*cli_args, "--reports", "dau_revenue"])
    main([*cli_args, "--module", "UA"])
    assert capsys.readouterr().out.splitlines() == [
        "dau_revenue: built, 2 rows",
        "dau_revenue: reused, 2 rows",
        "clicks_installs_engagement: built, 2 rows",
    ]
    with pytest.raises(SystemExit):
        main([*cli_args, "--all", "--end", "soon"])


def test_request_queue_overwrites_only_advertisers_with_valid_requests(
    spark, source_of, tmp_path
):
    def make_request(request_id, advertiser_id, start, module="UA"):
        base_fields = {
            "request_id": request_id,
            "advertiser_id": advertiser_id,
            "requested_at": "2015-11-30 08:00",
        }
        return {**base_fields, "module_name": module, "start_date": start}

    rows = [make_payment("u", tenant, advertiser_id=tenant) for tenant in (1, 2, 3)]
    first_batch = [make_request(tenant, tenant, "2015-10-01") for tenant in (1, 2, 3)]
    refresh_request_queue(
        spark, source_of(rows, refresh_requests=first_batch), tmp_path
    )

    second_batch = [make_request(4, 1, "2015-10-5"), make_request(5, 2, "2015-11-01")]
    second_batch += [
        make_request(6, 3, "2015-12-01"),
        make_request(7, 3, "", ""),
        make_request(8, 3, "2015-10-01", "Other"),
    ]
    result_df = refresh_request_queue(
        spark, source_of(rows, refresh_requests=second_batch), tmp_path
    )
    assert values(result_df, "advertiser_id", "request_id", "revenues") == [
        (1, 4, 1),
        (3, 3, 3),
    ]
    invalid_df = StoredTable(spark, tmp_path / "invalid_requests").read()
    assert values(invalid_df, "request_id", "reason") == [
        (6, "bad_order"),
        (7, "bad_date"),
    ]


def test_partial_build_from_interrupted_restatement_is_not_reused(
    spark, source_of, tmp_path, monkeypatch
):
    source = source_of(
        [make_payment("u", 1), make_payment("u", 2, log_received="2015-11-02")]
    )
    original_refresh = ReportRefresher.refresh
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            ReportRefresher,
            "refresh",
            lambda *args, force=False: 1 / 0 if force else original_refresh(*args),
        )
        restate_report(spark, source, REPORT.name, OCTOBER_PARAMS, tmp_path)
    assert (
        ReportRefresher(spark, source, tmp_path).refresh(REPORT, OCTOBER_PARAMS).action
        == "built"
    )
    assert values(spark.table(REPORT.name), "revenues") == [3]


@pytest.fixture
def define(tmp_path_factory):
    """Return a factory that writes the custom module 'Mine': a standard report plus ``own`` with the given SQL and types."""
    folder = tmp_path_factory.mktemp("definitions")

    def write_definitions(
        statement: str, column_types: list, report_names: tuple = ("dau_revenue", "own")
    ) -> ReportRegistry:
        (folder / "modules.json").write_text(json.dumps({"Mine": report_names}))
        (folder / "own.sql").write_text(statement)
        (folder / "own.types.json").write_text(json.dumps(column_types))
        return ReportRegistry(folder / "modules.json", folder)

    return write_definitions


def test_custom_report_is_reused_until_its_definition_changes(
    spark, source, define, tmp_path, capsys
):
    cli_args = [
        "--source",
        source,
        "--output",
        str(tmp_path),
        "--start",
        "2015-11-01",
        "--module",
        "Mine",
    ]
    for factor in (1, 1, 10):
        statement = f"SELECT {factor} * count(*) `all opens`, 7 gap, 1 flag, 8 rest FROM {{log_conversions}}"
        registry = define(
            f"{statement} WHERE log_created >= :start", ["integer", None, "bit"]
        )
        main(
            [
                *cli_args,
                "--module-file",
                str(registry.module_file),
                "--report-folder",
                str(registry.report_folder),
            ]
        )
    actions = [line.split()[1] for line in capsys.readouterr().out.splitlines()]
    assert actions == ["built,", "built,", "reused,", "reused,", "reused,", "built,"]
    assert spark.table("own").first().asDict() == {
        "all opens": 20,
        "gap": "7",
        "flag": True,
        "rest": "8",
    }


def test_invalid_custom_definitions_publish_nothing(spark, source, define, tmp_path):
    def refresh(*definition):
        refresh_module(
            spark,
            source,
            "Mine",
            "2015-10-01",
            definitions=define(*definition),
            output=tmp_path,
        )

    for invalid_args in [
        (["integer", "text"],),
        (["number"],),
        ([], ("dau_revenue", "missing")),
        ([], ("../own",)),
    ]:
        with pytest.raises(ValueError):
            refresh("SELECT 1 AS n", *invalid_args)
    assert not list(tmp_path.iterdir())
    with pytest.raises(Exception, match="column n expects integer but got: 12.50"):
        refresh("SELECT 12.50 AS n", ["integer"], ("own",))
    assert StoredTable(spark, tmp_path / "own").version is None


def test_csv_export_overwrites_only_its_own_files(spark, source, tmp_path):
    def read_exported_dates(report_name: str) -> list[str]:
        file_lines = (
            path.read_text().splitlines()
            for path in (tmp_path / report_name).rglob("*.csv")
        )
        return sorted(
            record["date"] for lines in file_lines for record in csv.DictReader(lines)
        )

    export_module(spark, source, "UA", OCTOBER_PARAMS.window, tmp_path)
    export_module(spark, source, "Engagement", OCTOBER_PARAMS.window, tmp_path)
    (tmp_path / "dau_revenue" / "notes.txt").write_text("the caller's own")
    retention_mtimes = get_data_file_mtimes(tmp_path / "retention_24h")
    assert export_module(spark, source, "UA", NOVEMBER_PARAMS.window, tmp_path)[0] == (
        "dau_revenue",
        "dau_revenue",
        2,
    )
    assert read_exported_dates("dau_revenue") == ["2015-11-05", "2015-11-06"]
    assert (
        export_module(
            spark, source, "UA", DateWindow("2001-01-01", "2001-01-01"), tmp_path
        )[0].row_count
        == 0
    )
    assert read_exported_dates("dau_revenue") == [] and list(
        (tmp_path / "dau_revenue").glob("*.csv")
    )
    assert get_data_file_mtimes(tmp_path / "retention_24h") == retention_mtimes
    assert (tmp_path / "dau_revenue" / "notes.txt").read_text() == "the caller's own"
